"""Run a job from the command line: ``python -m ordermart --help``."""

import sys

from ordermart.cli import main

sys.exit(main())
