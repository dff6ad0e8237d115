"""Compare a Spark result with the result of a DuckDB query over the same files."""

from collections import Counter
from pathlib import Path

import duckdb

from dropsift.schemas import BY_TABLE

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in BY_TABLE:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df, sql: str, data_dir) -> int:
    """Assert that column names, types and rows match the query result, ignoring row order. Return the row count."""
    cursor = connect(data_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == expected_dtypes
    expected = _to_multiset(cursor.fetchall())
    actual = _to_multiset(df.collect())
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, surplus {list(actual - expected)[:3]}"
    return actual.total()


def _to_multiset(rows) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits and -0.0 normalized to 0.0."""
    return Counter(
        tuple(f"{value:z.10g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
