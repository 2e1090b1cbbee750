"""Entry point for `python -m devpulse` and for `spark-submit`."""

import sys

from devpulse.cli import main

sys.exit(main())
