"""CLI entry point for ``python -m ferrylane`` and ``spark-submit``."""

import sys

from ferrylane.cli import main

if __name__ == "__main__":
    sys.exit(main())
