"""Reference SQL queries for cross-checking job output on a second engine.

Each is a DuckDB query in the ``sql`` directory next to its job. The queries favour clarity over
scalability and may use the relations defined in ``plans/sql/valued_book.sql``.
"""

from importlib import resources

from lossbook.job import JOB_PACKAGES

_SHARED_SQL_NAME = "valued_book"


def load_sql_statements() -> dict[str, str]:
    """Return a self-contained query over the input tables for each job that has one, keyed by job name."""
    queries = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for entry in (resources.files(package) / "sql").iterdir()
    }
    shared_sql = queries.pop(_SHARED_SQL_NAME)
    return {
        name: f"{shared_sql}SELECT * FROM (\n{query})"
        for name, query in sorted(queries.items())
    }
