"""Entry point for ``python -m tallycart`` and ``spark-submit``."""

import sys

from tallycart.cli import main

if __name__ == "__main__":
    sys.exit(main())
