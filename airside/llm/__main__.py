"""Command-line entry point for the corpus jobs: ``python -m airside.llm <job> <data_dir> [options]``."""

from airside.cli import main
from airside.jobs import discover_jobs
from airside.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
