"""CLI entry point for ``python -m rimcast`` and spark-submit."""

from rimcast.cli import main

main()
