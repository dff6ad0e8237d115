"""Helpers for inspecting and tuning Spark query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SMALL_SPLIT_BYTES = 3 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_known_row_count(df: DataFrame) -> int | None:
    """Return the row count from plan statistics if known (e.g. for a materialized cache), without triggering a job."""
    row_count = df.select("*")._jdf.queryExecution().optimizedPlan().stats().rowCount()
    return int(row_count.get()) if row_count.isDefined() else None


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to be split across all cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * _SMALL_SPLIT_BYTES
        else df
    )


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, which stops Spark from inlining an expensive expression at every use."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
