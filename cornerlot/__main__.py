"""Entry point for ``python -m cornerlot`` and ``spark-submit``."""

import sys

from cornerlot.cli import main

sys.exit(main())
