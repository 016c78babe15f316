"""CLI entry point for ``python -m tonearm`` and ``spark-submit``."""

import sys

from tonearm.cli import main

sys.exit(main())
