"""End-to-end batch jobs: each reads its input, composes operators and writes the results."""
