"""CLI entry point for ``python -m depotlake`` and ``spark-submit``."""

from depotlake.cli import main

if __name__ == "__main__":
    main()
