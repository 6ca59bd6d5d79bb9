"""Entry point for ``python -m chainloom`` and ``spark-submit``."""

import sys

from chainloom.cli import main

sys.exit(main())
