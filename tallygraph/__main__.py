"""Entry point for ``python -m tallygraph`` and ``spark-submit``."""

import sys

from tallygraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
