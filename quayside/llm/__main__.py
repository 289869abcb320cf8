"""The command line for the corpus jobs: ``python -m quayside.llm list``, ``describe`` and ``run``."""

from quayside.__main__ import main
from quayside.catalog import discover_jobs
from quayside.llm import jobs

if __name__ == "__main__":
    main(available=discover_jobs(jobs))
