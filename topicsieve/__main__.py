"""Entry point for ``python -m topicsieve`` and ``spark-submit``."""

import sys

from topicsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
