"""Exact quantiles for groups of any size. Spark's ``percentile`` would buffer each group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.functions.names import extract_tld
from dropsift.operators.skew import lookup_join, with_running_values
from dropsift.sources.scratch import materialize


def compute_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's ``size`` and ``median``: its middle value, or the mean of the middle two."""
    size = F.col("size")
    middle_values = _cumulative_counts(df, keys, value_column).filter(
        _covers_position(F.ceil(size / 2)) | _covers_position(F.floor(size / 2) + 1)
    )
    return middle_values.groupBy(*keys, "size").agg(F.avg(value_column).alias("median"))


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``size`` and its nearest-rank percentile for each ``pct``.

    This is the smallest value with at least ``pct`` percent of the group at or below it.
    """
    candidates = _cumulative_counts(df, keys, value_column).withColumn(
        "pct", F.explode(F.lit(list(percentiles)))
    )
    position = F.greatest(F.ceil(F.col("size") * F.col("pct") / 100), F.lit(1))
    return candidates.filter(_covers_position(position)).select(
        *keys, "pct", "size", value_column
    )


def compute_rank_quantiles(
    domains: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of positive page ranks per TLD. Ranks have low cardinality, so exact results are cheap."""
    ranked = domains.filter(F.col("page_rank") > 0).withColumn(
        "tld", extract_tld(F.col("name"))
    )
    return compute_percentiles(
        ranked, ["tld"], "page_rank", percentiles
    ).withColumnRenamed("size", "names")


def _cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each distinct non-null value per group with its ``count``, the count ``below`` it and group ``size``."""
    histogram = materialize(
        df.filter(F.isnotnull(value_column)).groupBy(*keys, value_column).count()
    )
    cumulative = with_running_values(
        histogram, keys, [value_column], totals={"below": F.col("count")}
    )
    return lookup_join(
        cumulative, histogram.groupBy(*keys).agg(F.sum("count").alias("size")), keys
    )


def _covers_position(position: Column) -> Column:
    """Check whether a histogram row covers the given 1-based position in its sorted group."""
    return (position > F.col("below")) & (position <= F.col("below") + F.col("count"))
