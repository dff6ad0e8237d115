"""Skew-resistant joins and running aggregates, for data where one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dropsift.operators.planning import with_columns_no_inline

# Target rows per chunk for running aggregates. Up to MAX_CUTS boundary rows, averaging CUT_BYTES, are broadcast.
CHUNK_ROWS = 1_000_000
CHUNKS_PER_TASK = 8
MAX_CUTS = 65_535
CUT_BYTES = 512

# Maximum number of salts per join key.
SALTS = 4_096


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key. The join is null-safe.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle, which
    a lookup just aggregated by the key does not. Joining on a struct of the keys forces a separate shuffle.
    Spark then broadcasts the lookup if it is small at runtime, and otherwise splits the skewed partitions.
    """
    df, lookup = (
        side.withColumn("_join_key", F.struct(*keys)) for side in (df, lookup)
    )
    return df.join(lookup.drop(*keys), "_join_key", how).drop("_join_key")


def salted_join(df: DataFrame, skewed_df: DataFrame, key: str) -> DataFrame:
    """Inner join to ``skewed_df``, salting the join key to handle skew without relying on AQE.

    Each row of ``skewed_df`` is salted by a hash of its values. Rows of ``df`` are replicated only for the salts
    present for their key, so a key with a single match adds no extra rows.
    """
    salted = skewed_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*skewed_df.columns), F.lit(SALTS))
    )
    return (
        df.join(salted.select(key, "_salt").distinct(), key)
        .join(salted, [key, "_salt"])
        .drop("_salt")
    )


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    row_estimate: int | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same keys, without sorting a whole key in one task.

    ``totals`` are integer sums over the preceding rows, and ``previous`` takes their last non-null value.
    ``order_by`` must be unique within each key. With no keys, the whole table is one sequence.

    Long sequences are split into chunks that are sorted independently. Each chunk's aggregates are carried forward
    to later chunks, so the result does not depend on the chunk boundaries. The input is read more than once, so
    materialize it if it is expensive to compute. Pass ``row_estimate`` to skip the row count.
    """
    totals, previous = totals or {}, previous or {}
    chunked = _with_chunks(
        df, keys, order_by, df.count() if row_estimate is None else row_estimate
    )
    group_key = F.struct("_chunk", *keys)
    sort_key = F.struct(*order_by)

    chunk_aggregates = (
        chunked.filter(F.isnotnull("_cuts"))
        .groupBy("_sequence", "_chunk_no", "_chunk", *keys)
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in previous.items()
            ),
        )
    )
    preceding_chunks = _preceding_rows_window(["_sequence", *keys], ["_chunk_no"])
    carry_forward = chunk_aggregates.select(
        group_key.alias("_group"),
        *(
            F.sum(name).over(preceding_chunks).alias(f"_carried_{name}")
            for name in totals
        ),
        *(
            F.last(name, ignorenulls=True)
            .over(preceding_chunks)
            .alias(f"_carried_{name}")
            for name in previous
        ),
    )

    preceding_rows = _preceding_rows_window(["_chunk", *keys], order_by)
    within_chunks = (
        chunked.select(*df.columns, "_chunk")
        .repartition("_chunk")
        .withColumns(
            {name: F.sum(value).over(preceding_rows) for name, value in totals.items()}
            | {
                name: F.last(value, ignorenulls=True).over(preceding_rows)
                for name, value in previous.items()
            }
        )
    )
    return within_chunks.join(
        F.broadcast(carry_forward), group_key == F.col("_group"), "left"
    ).select(
        *df.columns,
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in totals
        ),
        *(F.coalesce(name, f"_carried_{name}").alias(name) for name in previous),
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Add each row's ``_sequence``, its chunk boundaries (``_cuts``) if any, a ``_chunk_no`` and a ``_chunk`` ID.

    Boundaries are sampled as the rows with the lowest hashes, so each sequence gets a number proportional to its
    length, and the sample is deterministic across retries and re-evaluations. All input rows are kept.
    """
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_boundaries = min(
        max(row_count // CHUNK_ROWS, num_tasks * CHUNKS_PER_TASK - 1), MAX_CUTS
    )
    row_hash = F.xxhash64(*keys, *order_by)
    # Without keys the sequence ID is 0, written so that Spark cannot constant-fold it and plan a nested loop join.
    sequence_id = F.xxhash64(*keys) if keys else row_hash.bitwiseAND(0)
    keyed = df.withColumns({"_sequence": sequence_id, "_place": F.struct(*order_by)})
    # Rows with keys longer than CUT_BYTES are proportionally less likely to be sampled as boundaries.
    uniform_hash = row_hash / 2.0**64 + 0.5
    sample_fraction = 2 * num_boundaries / max(row_count, 1)
    key_bytes = F.octet_length(F.struct(*keys, *order_by).cast("string"))
    boundaries = (
        keyed.filter(
            (uniform_hash < sample_fraction)
            & (uniform_hash * key_bytes < sample_fraction * CUT_BYTES)
        )
        .select("_sequence", "_place", row_hash.alias("lot"))
        .orderBy("lot", "_sequence", "_place")
        .limit(num_boundaries)
        .groupBy("_sequence")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )
    if df.is_cached:
        # AQE does not reuse stages that read a cache, so each use of the boundaries would rescan the input.
        boundaries = spark.createDataFrame(boundaries.toArrow(), boundaries.schema)
    joined = keyed.join(F.broadcast(boundaries), "_sequence", "left").withColumn(
        "_passed", F.lit(0)
    )
    # Binary search over the boundaries, unrolled so that it stays in generated code. If inlined into a later join
    # key or filter, the expression would triple in size with every step.
    for step in (1 << bit for bit in reversed(range(num_boundaries.bit_length()))):
        is_past_boundary = f"get(_cuts, _passed + {step - 1}) <= _place"
        joined = joined.withColumn(
            "_passed", F.expr(f"if({is_past_boundary}, _passed + {step}, _passed)")
        )
    chunked = with_columns_no_inline(joined, _chunk_no=F.col("_passed"))
    return chunked.withColumn(
        "_chunk", F.col("_sequence").bitwiseXOR(F.col("_chunk_no"))
    )
