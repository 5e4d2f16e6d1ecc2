"""CLI entry point for ``python -m pledgebook`` and ``spark-submit``."""

import sys

from pledgebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
