"""CLI entry point: ``python -m offertrail --help``."""

from offertrail.cli import main

main()
