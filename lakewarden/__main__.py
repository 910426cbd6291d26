"""CLI entry point for ``python -m lakewarden`` and ``spark-submit``."""

import sys

from lakewarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
