"""Run any of the corpus queries from the command line."""

from tallyard.cli import main
from tallyard.llm import queries

JOBS = {name: getattr(queries, name) for name in queries.__all__}

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS, program="tallyard.llm"))
