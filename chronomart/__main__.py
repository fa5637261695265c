"""Entry point for `python -m chronomart` and `spark-submit chronomart/__main__.py`."""

import sys

from chronomart.cli import main

if __name__ == "__main__":
    sys.exit(main())
