"""CLI entry point for ``python -m cardtally`` and ``spark-submit cardtally/__main__.py``."""

from cardtally.cli import main

main()
