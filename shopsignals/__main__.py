"""CLI entry point for ``python -m shopsignals`` and ``spark-submit``."""

from shopsignals.cli import main

if __name__ == "__main__":
    main()
