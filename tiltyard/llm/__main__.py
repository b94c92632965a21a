"""Command-line entry point: ``python -m tiltyard.llm <query> <data_dir> [options]``."""

from tiltyard.cli import main
from tiltyard.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
