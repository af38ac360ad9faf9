"""CLI entry point for ``python -m homestage`` and ``spark-submit``."""

from homestage.cli import main

main()
