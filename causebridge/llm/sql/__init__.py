"""Unoptimized DuckDB reference SQL for the exactly computable columns of the corpus queries.

The library never runs these statements; tests use them to validate the Spark plans. Columns that
depend on a trained model or random sampling are omitted.
"""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the query in ``NAME.sql``, prefixed with the shared ``worded`` relation it may use."""
    shared_sql, query_sql = (
        files(__package__).joinpath(f"{n}.sql").read_text() for n in ("_worded", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
