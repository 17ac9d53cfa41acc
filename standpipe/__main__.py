"""Entry point for running the CLI with `python -m standpipe` or spark-submit."""

import sys

from standpipe.cli import main

if __name__ == "__main__":
    sys.exit(main())
