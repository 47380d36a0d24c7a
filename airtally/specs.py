"""Reference DuckDB SQL for the queries, which the tests use to validate job output.

A query's spec is ``sql/<query>.sql`` next to its module. It is written for clarity rather than
scale, and may use the common table expressions (CTEs) in ``airtally/sql/parsed_tables.sql``.
"""

from importlib.resources import files

from airtally.catalog import Query


def get_sql_spec(query: Query) -> str | None:
    """Return the query as one statement over the stored tables, or None if it has no SQL form."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return prepend_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a ``SELECT`` statement."""
    ctes = (files("airtally") / "sql" / "parsed_tables.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"
