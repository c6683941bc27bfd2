"""CLI entry point. Run `python -m starload` or pass this file to `spark-submit`."""

import sys

from starload.cli import main

if __name__ == "__main__":
    sys.exit(main())
