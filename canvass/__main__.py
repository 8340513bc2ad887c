"""CLI entry point for ``python -m canvass`` and ``spark-submit canvass/__main__.py``."""

import sys

from canvass.cli import main

sys.exit(main())
