"""Run the CLI with `python -m cinetally` or `spark-submit`."""

import sys

from cinetally.cli import main

sys.exit(main())
