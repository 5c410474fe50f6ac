"""Run a corpus job from the command line."""

from landloom.cli import main
from landloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
