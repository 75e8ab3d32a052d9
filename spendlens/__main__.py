"""Entry point for ``python -m spendlens`` and ``spark-submit``."""

import sys

from spendlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
