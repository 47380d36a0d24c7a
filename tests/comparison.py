"""Compare Spark results against DuckDB results computed from the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.specs import prepend_ctes
from tests.builders import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the shared CTEs and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(prepend_ctes(statement)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with connect(data_dir) as connection:
        assert_same_table(result.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order; floats use rtol=1e-8."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-11, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones from timestamps and sort the rows, by non-float columns first."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.schema.names).sort_by(
        [(f.name, "ascending") for f in sort_fields]
    )
