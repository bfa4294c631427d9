"""Run a text job from the command line: ``python -m paysieve.llm JOB DATA_DIR [options]``."""

from paysieve.cli import main
from paysieve.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
