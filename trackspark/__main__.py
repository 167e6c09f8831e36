"""Entry point for ``python -m trackspark`` and ``spark-submit``."""

import sys

from trackspark.cli import main

sys.exit(main())
