"""Run a job: python -m policylake --help"""

import sys

from policylake.cli import main

sys.exit(main())
