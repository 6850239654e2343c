"""Entry point for ``python -m tidewheel`` and for ``spark-submit``."""

from tidewheel.cli import main

main()
