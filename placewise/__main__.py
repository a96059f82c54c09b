"""Entry point for ``python -m placewise`` and for ``spark-submit``."""

from placewise.cli import main

main()
