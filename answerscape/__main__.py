"""CLI entry point for ``python -m answerscape`` and ``spark-submit``."""

import sys

from answerscape.cli import main

sys.exit(main())
