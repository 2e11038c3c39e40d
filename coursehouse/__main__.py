"""Entry point for ``python -m coursehouse`` and ``spark-submit``."""

import sys

from coursehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
