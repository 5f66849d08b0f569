"""Entry point for `python -m jobmill` and for spark-submit."""

from jobmill.cli import main

main()
