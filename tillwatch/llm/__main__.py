"""CLI entry point: `python -m tillwatch.llm <job> <input folder> [options]`."""

from tillwatch import cli
from tillwatch.llm import jobs

cli.main(modules=[jobs])
