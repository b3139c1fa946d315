"""Run a text job from the command line: ``python -m wickwork.llm JOB SOURCE [options]``."""

from wickwork.__main__ import main
from wickwork.jobs import discover_jobs
from wickwork.llm import jobs

JOBS = discover_jobs(jobs)

if __name__ == "__main__":
    main(jobs=JOBS)
