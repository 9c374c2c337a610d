"""CLI entry point. Run ``python -m ratingshift``, or pass this file to ``spark-submit``."""

import sys

from ratingshift.cli import main

sys.exit(main())
