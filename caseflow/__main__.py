"""Entry point for ``python -m caseflow`` and for ``spark-submit``."""

import sys

from caseflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
