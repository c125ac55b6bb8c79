"""CLI entry point for ``python -m demandlab`` and spark-submit."""

import sys

from demandlab.cli import main

sys.exit(main())
