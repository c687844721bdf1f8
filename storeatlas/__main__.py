"""Entry point for `python -m storeatlas` and for spark-submit."""

import sys

from storeatlas.cli import main

sys.exit(main())
