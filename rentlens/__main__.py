"""CLI entry point for ``python -m rentlens`` and ``spark-submit rentlens/__main__.py``."""

import sys

from rentlens.cli import main

sys.exit(main())
