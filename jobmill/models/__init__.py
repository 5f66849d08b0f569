"""Text encoders and models that predict job outcomes from features available at submission time."""
