"""CLI entry point for ``python -m spreadloom`` and ``spark-submit``."""

from spreadloom.cli import main

if __name__ == "__main__":
    main()
