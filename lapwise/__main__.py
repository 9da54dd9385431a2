"""CLI entry point for ``python -m lapwise`` and ``spark-submit lapwise/__main__.py``."""

import sys

from lapwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
