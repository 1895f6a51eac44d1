"""Entry point for ``python -m lossbook`` and for ``spark-submit``."""

from lossbook.cli import main

main()
