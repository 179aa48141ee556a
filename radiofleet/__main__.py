"""Entry point for ``python -m radiofleet`` and for ``spark-submit``."""

import sys

from radiofleet.cli import main

sys.exit(main())
