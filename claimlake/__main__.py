"""CLI entry point for `python -m claimlake` and `spark-submit`."""

import sys

from claimlake.cli import main

sys.exit(main())
