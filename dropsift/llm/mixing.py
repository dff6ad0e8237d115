"""Mix the sources of a corpus to target weights by systematic sampling.

Within a source, the cumulative sum of expected copies, shifted by one random offset, gives each document an
interval. The document is emitted once for each integer in that interval. Documents are sorted by size, so a
source's sampled word count differs from its target by less than the size of its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.llm.columns import (
    WORD_PATTERN,
    null_to_empty,
    repeat_rows,
    row_key,
    unique_column_name,
)
from dropsift.operators.planning import repartition_small_scan
from dropsift.operators.skew import lookup_join, with_running_values
from dropsift.sources.scratch import materialize

# Expected copies are fixed-point multiples of 2 ** -_FRACTION_BITS, so sums are exact regardless of partitioning.
_FRACTION_BITS = 24


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources_df = materialize(docs.select("source").distinct())
    ranked_df = with_running_values(
        sources_df, [], [F.isnull("source"), "source"], totals={"rank": F.lit(1)}
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked_df.select(
        "source", weights[(F.col("rank") % len(pattern)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0
) -> DataFrame:
    """Build a sampling plan that gives the number of copies of each input row.

    Returns ``key``, ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    A budget of ``volume`` times the corpus word count is allocated to sources in proportion to their ``weight``.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources. The plan is deterministic for the same rows and seed.

    Null is treated as a regular source. A source with no positive weight or no words is not sampled, and multiple
    weights for one source are summed. A null text has size 0. Ties in size are broken by a seeded hash. Duplicate
    rows all count, and are sampled as one unit of their combined size. Other columns are ignored.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    texts_df = repartition_small_scan(docs.select("doc_id", "source", "text"))
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    units_df = materialize(
        texts_df.groupBy(
            row_key(texts_df).alias("key"), "source", word_count.alias("size")
        ).agg(F.count("*").alias("rows"))
    )
    targets_df = _compute_source_targets(units_df, weights, volume, max_copies)
    expected_copies = F.round(
        F.zeroifnull(F.try_divide("target", "source_size")) * 2**_FRACTION_BITS
    ).cast("long")
    cumulative_df = with_running_values(
        materialize(
            lookup_join(units_df, targets_df, ["source"]).withColumn(
                "expected", expected_copies
            )
        ),
        ["source"],
        [F.col("size") * F.col("rows"), F.xxhash64(F.lit(seed), "key"), "key"],
        totals={"before": F.col("expected")},
    )
    start = F.col("before") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.lit(2**_FRACTION_BITS)
    )
    copies = F.shiftright(start + F.col("expected"), _FRACTION_BITS) - F.shiftright(
        start, _FRACTION_BITS
    )
    plan_df = repeat_rows(cumulative_df, "rows")
    return plan_df.select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Resample the corpus according to ``plan_mix`` with the same options, preserving all columns.

    The copies of a row are numbered from 1 in ``copy``, which overwrites any existing column of that name.
    """
    sample_col = unique_column_name(docs, "drawn")
    plan_df = plan_mix(docs, weights, **options).filter("copies > 0")
    plan_df = plan_df.select(
        F.struct(F.struct("key", "source").alias("unit"), "copies").alias(sample_col)
    ).distinct()
    join_key = F.struct(row_key(docs).alias("key"), docs["source"])
    copy_number = F.explode(F.sequence(F.lit(1), F.col(sample_col)["copies"]))
    return (
        docs.join(plan_df, join_key == F.col(sample_col)["unit"])
        .withColumn("copy", copy_number)
        .drop(sample_col)
    )


def _compute_source_targets(
    units_df: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by water-filling.

    The level (words per unit of weight) is raised until no further source reaches its cap.
    """
    sizes_df = units_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources_df = materialize(
        lookup_join(sizes_df, weights, ["source"], "left").fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")

    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        remaining_budget = volume * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        num_capped, next_level = sources_df.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if num_capped == prev_num_capped or next_level is None:
            return sources_df.select(
                "source", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = max(level, next_level)
        prev_num_capped = num_capped
