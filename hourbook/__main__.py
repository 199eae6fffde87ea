"""CLI entry point for `python -m hourbook` and `spark-submit`."""

import sys

from hourbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
