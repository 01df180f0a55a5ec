"""CLI entry point for `python -m sendscope` and `spark-submit`."""

import sys

from sendscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
