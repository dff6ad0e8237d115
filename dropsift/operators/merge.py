"""Batch operations on keyed tables: last-write-wins deduplication, upsert, update and lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any extra per-key ``aggregates``.

    The remaining columns break ties, so the result is deterministic across task retries. This uses an aggregate
    rather than a window so that each task reduces a hot key to one row before the shuffle.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("_latest"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return latest.select(*keys, "_latest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def get_latest_per_name(writes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each name's latest write according to ``order_by``, with its count of distinct ``writes``."""
    return get_latest_per_key(
        writes.distinct(), ["name"], order_by, writes=F.count("*")
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: str = "name") -> DataFrame:
    """Insert the incoming rows, fully replacing any stored rows with the same key.

    ``incoming`` must be unique on the key. Each side is computed and shuffled once.
    """
    return _apply_changes(stored, incoming.select(*stored.columns), key, "full")


def upsert_few(stored: DataFrame, incoming: DataFrame, key: str = "name") -> DataFrame:
    """Perform an ``upsert`` with an anti join and a union, for incoming rows that are cheap to read twice.

    Filters on the result are pushed down to both sides. If Spark can broadcast the incoming keys, there is no shuffle.
    """
    return (
        stored.join(incoming.select(key), key, "left_anti")
        .select(*stored.columns)
        .unionByName(incoming)
    )


def update(stored: DataFrame, changes: DataFrame, key: str = "name") -> DataFrame:
    """Overwrite the columns present in ``changes`` on matching rows, including with nulls.

    ``changes`` must be unique on the key. No rows are inserted.
    """
    return _apply_changes(stored, changes, key, "left")


def lookup_domain(domains: DataFrame, name: str) -> DataFrame:
    """Return the row with exactly this name, if any. The predicate is pushed down to the file scan."""
    return domains.filter(F.col("name") == name)


def lookup_domains(domains: DataFrame, requested: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the stored values for each distinct name in ``requested``."""
    names = requested.select("name").dropna().distinct()
    joined = names.join(
        filter_by_keys(domains, names).withColumn("found", F.lit(True)), "name", "left"
    )
    value_columns = [column for column in domains.columns if column != "name"]
    return joined.select(
        "name", F.col("found").isNotNull().alias("found"), *value_columns
    )


def filter_by_keys(
    stored: DataFrame, lookup_keys: DataFrame, key: str = "name"
) -> DataFrame:
    """Keep the stored rows whose key appears in ``lookup_keys``, which must be unique on the key.

    An outer or anti join from a small key set would shuffle the whole table. This prefilters it with a broadcast
    semi join.
    """
    return stored.join(lookup_keys.select(key), key, "left_semi").select(
        *stored.columns
    )


def _apply_changes(
    stored: DataFrame, changes: DataFrame, key: str, how: str
) -> DataFrame:
    columns = changes.drop(key).columns
    change = F.col("_change")
    joined = stored.join(
        changes.select(key, F.struct(*columns).alias("_change")), key, how
    )
    values = {
        column: F.when(change.isNotNull(), change[column]).otherwise(F.col(column))
        for column in columns
    }
    return joined.withColumns(values).select(*stored.columns)
