"""Command-line entry point: ``python -m broadloom.llm <job> <data folder> [--result <folder>]``."""

from broadloom.cli import main
from broadloom.llm import jobs

main(modules=[jobs])
