"""CLI entry point. Run with `python -m saverscope`, or pass this file to `spark-submit`."""

import sys

from saverscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
