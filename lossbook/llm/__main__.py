"""Command-line entry point for the corpus queries: ``python -m lossbook.llm QUERY DATA_DIR [options]``."""

from lossbook.cli import main
from lossbook.llm import queries

main(jobs={query.__name__: query for query in queries.ALL_QUERIES})
