"""Run ``python -m postflow <job> ...``; see :mod:`postflow.cli`."""

from postflow.cli import main

main()
