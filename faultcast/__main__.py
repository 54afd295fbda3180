"""CLI entry point for ``python -m faultcast`` and ``spark-submit faultcast/__main__.py``."""

import sys

from faultcast.cli import main

sys.exit(main())
