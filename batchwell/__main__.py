"""Entry point for ``python -m batchwell`` and for ``spark-submit``."""

import sys

from batchwell.cli import main

sys.exit(main())
