"""Entry point for `python -m fleetmeter` and spark-submit."""

import sys

from fleetmeter.cli import main

if __name__ == "__main__":
    sys.exit(main())
