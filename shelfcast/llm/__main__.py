"""Command-line entry point for corpus jobs: ``python -m shelfcast.llm JOB DATA_DIR [options]``."""

from shelfcast.catalog import discover_jobs
from shelfcast.cli import main
from shelfcast.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
