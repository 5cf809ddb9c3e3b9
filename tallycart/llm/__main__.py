"""Command-line interface for the corpus jobs: ``python -m tallycart.llm JOB DATA_DIR [options]``."""

import sys

from tallycart.cli import main
from tallycart.llm import queries
from tallycart.llm.tables import size_shuffles_for_corpus

JOBS = {
    name.removeprefix("run_"): job
    for name, job in vars(queries).items()
    if name.startswith("run_")
}

if __name__ == "__main__":
    sys.exit(main(known=JOBS, prepare=size_shuffles_for_corpus))
