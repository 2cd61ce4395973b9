"""Entry point for ``python -m paylens``."""

import sys

from paylens.cli import main

if __name__ == "__main__":
    sys.exit(main())
