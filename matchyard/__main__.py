"""Entry point for `python -m matchyard` and for `spark-submit`."""

import sys

from matchyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
