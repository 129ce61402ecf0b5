"""Command-line entry point for the corpus jobs: ``python -m tablegate.llm <job> <data_dir> [options]``."""

import sys

from tablegate.cli import main
from tablegate.llm import queries
from tablegate.plans.catalog import get_public_functions

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in get_public_functions(queries)}))
