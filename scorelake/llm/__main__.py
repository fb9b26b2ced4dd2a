"""CLI entry point for the corpus jobs: ``python -m scorelake.llm <job> <data_dir> [options]``."""

import sys

from scorelake import cli, llm

if __name__ == "__main__":
    sys.exit(cli.main(packages=[llm]))
