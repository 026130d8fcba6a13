"""Entry point for ``python -m pipekit`` and ``spark-submit``."""

from pipekit.cli import main

main()
