"""CLI entry point for ``python -m railgauge`` and ``spark-submit``."""

import sys

from railgauge.cli import main

sys.exit(main())
