"""Entry point for ``python -m roadbook`` and ``spark-submit``."""

from roadbook.cli import main

main()
