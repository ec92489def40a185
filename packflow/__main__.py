"""CLI entry point."""

from packflow.cli import main

main()
