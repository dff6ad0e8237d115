"""Helpers for building small test inputs and collecting results as plain Python values."""

import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dropsift import schemas
from dropsift.functions.pages import PageLayout

START = datetime(2024, 1, 1)
LAYOUT = PageLayout()

# Defaults for non-nullable columns that a test does not set.
_COLUMN_DEFAULTS = {
    "crawl_id": 1,
    "page_no": 1,
    "batch_id": 1,
    "file_id": 1,
    "feed": "amber",
    **dict.fromkeys(
        (
            "captured_at",
            "scanned_at",
            "edited_at",
            "checked_at",
            "received_at",
            "updated_at",
        ),
        START,
    ),
}


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. A non-string first column (the id) defaults to 1, 2, ..."""
    schema = schemas.BY_TABLE[table]
    has_numeric_id = schema[0].dataType.simpleString() != "string"
    records = [
        _COLUMN_DEFAULTS | ({schema.names[0]: n} if has_numeric_id else {}) | row
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_table_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows), schemas.BY_TABLE[table])


def make_df(spark, schema_ddl: str, rows):
    """Build a DataFrame from tuples and a DDL schema such as ``name string, rank double``."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_domains_df(spark, names, **values):
    """Build a ``dev_domains`` DataFrame with one row per name, applying ``values`` to every row."""
    return make_table_df(
        spark, "dev_domains", [{"name": name, **values} for name in names]
    )


def save(data_dir, table: str, rows: list[dict]) -> str:
    """Write rows as a new Parquet file in the table's folder under ``data_dir``, and return the table's path."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        path / f"part-{len(list(path.iterdir())):04d}.parquet",
    )
    return str(path)


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sort_rows(rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column: str) -> list:
    return [row[0] for row in collect_rows(df, column)]


def make_listing_page(
    names, title=LAYOUT.expected_title, pager=("1", "2", "Next"), ranks=None
) -> str:
    """Build a synthetic HTML page in the listing site's layout. The table is omitted if ``names`` is None."""
    cells = zip(names or [], ranks or ["1.5"] * len(names or []))
    rows = "".join(
        f'<tr><td><a class="{LAYOUT.link_class}">{name}</a></td><td>{rank}</td><td>2024-01-01</td></tr>'
        for name, rank in cells
    )
    table = "" if names is None else f"<table><tbody>{rows}</tbody></table>"
    items = "".join(f"<li><a>{item}</a></li>" for item in pager)
    return (
        f'<h2 id="{LAYOUT.title_id}">{title}</h2><div id="{LAYOUT.listing_id}">{table}'
        f'<div id="{LAYOUT.pager_id}"><ul>{items}</ul></div></div>'
    )


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df) -> list[float]:
    """Execute a DataFrame and return the row count of each shuffle stage, to three significant digits."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(row_count)
        for row_count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]
