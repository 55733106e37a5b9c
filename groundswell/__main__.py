"""Entry point for ``python -m groundswell`` and ``spark-submit``."""

from groundswell.cli import main

main()
