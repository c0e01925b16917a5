"""CLI entry point for ``python -m stayscore`` and ``spark-submit``."""

from stayscore.cli import main

main()
