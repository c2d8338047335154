"""CLI entry point for ``python -m shiftledger`` and ``spark-submit``."""

import sys

from shiftledger.cli import main

sys.exit(main())
