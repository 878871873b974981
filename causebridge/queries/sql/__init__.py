"""Unoptimized DuckDB SQL reference implementations of the queries.

Only the tests run these statements, to validate the Spark plans against an independent
implementation. Each reads the input tables as views, along with the relations in ``_shared``.
"""

from importlib.resources import files


def load_statements(package: str = __package__) -> dict[str, str]:
    """Return the complete statement for each ``NAME.sql`` in a package, keyed by name."""
    shared_sql = files(__package__).joinpath("_shared.sql").read_text("utf-8")
    return {
        path.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{path.read_text('utf-8')})"
        for path in sorted(files(package).iterdir(), key=lambda path: path.name)
        if path.name.endswith(".sql") and not path.name.startswith("_")
    }
