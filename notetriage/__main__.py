"""Entry point for ``python -m notetriage`` and for ``spark-submit``."""

import sys

from notetriage.cli import main

if __name__ == "__main__":
    sys.exit(main())
