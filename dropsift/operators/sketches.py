"""Sketch-based approximations for queries whose exact answers would shuffle every name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.operators.feeds import RECENT_DAYS

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# Four names per 64-bit word and six bits per name give a false positive rate of about 0.4%.
_NAMES_PER_WORD = 4
_BITS_PER_NAME = 6
_MIN_WORDS_PER_FILE = 20_000

# The error of a frequent-items sketch is at most 3.5 * row count / number of tracked items.
_TRACKED_PER_FREQUENT_NAME = 10
_SKETCH_GROUPS = 256


def estimate_rolling_distinct_names(
    scans: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Estimate distinct names per feed and scan date, both for that day and for the trailing window of ``days``."""
    daily = (
        scans.dropna(subset="name").groupBy(
            "feed", F.to_date("scanned_at").alias("day")
        )
        # Hash the name first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("name"), _REGISTER_BITS).alias("sketch"))
    )
    windows = daily.withColumn(
        "scan_date", F.explode(F.sequence("day", F.date_add("day", days - 1)))
    )
    day_count = F.when(
        F.col("scan_date") == F.col("day"), F.hll_sketch_estimate("sketch")
    )
    estimates = windows.groupBy("feed", "scan_date").agg(
        F.max(day_count).alias("day_names"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("window_names"),
    )
    return estimates.dropna(subset="day_names")


def estimate_frequent_checks(
    checks: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return names found in at least ``1 / inverse_support`` of all rows, with their estimated number of ``checks``.

    Scans the input once and shuffles only sketches. No frequent name is missed, and the count error is less than
    half the threshold.
    """
    max_items_tracked = inverse_support * _TRACKED_PER_FREQUENT_NAME
    # Merge in two stages so that no single task receives the sketches of all input splits.
    partial = checks.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("name"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Without a grouping key, empty input would produce one row with a null sketch, which makes Spark fail.
    merged = partial.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    names = merged.select("rows", F.inline(top_k).alias("name", "checks"))
    return names.filter(F.col("checks") * inverse_support >= F.col("rows")).drop("rows")


def build_bloom_filter(domains: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the names as a table of 64-bit words, about three bytes per name in Parquet.

    All bits for a name fall in one word, so the filter is built with an aggregation and probed with a join, and
    never has to fit on one machine.
    """
    word_count = domains.count() // _NAMES_PER_WORD + 1
    words = domains.groupBy(_bloom_word_index(word_count)).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    words = words.withColumn("word_count", F.lit(word_count).cast("bigint"))
    return words.coalesce(word_count // _MIN_WORDS_PER_FILE + 1).sortWithinPartitions(
        "word"
    )


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each distinct name with ``maybe_stored``. False positives are possible; false negatives are not."""
    first_row = bloom_filter.select("word_count").head()
    names = (
        df.select("name")
        .dropna()
        .distinct()
        .select("name", _bloom_word_index(first_row[0] if first_row else 1))
    )
    maybe_stored = (
        F.col("bits").bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
    )
    return names.join(bloom_filter, "word", "left").select(
        "name", maybe_stored.alias("maybe_stored")
    )


def _bloom_word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("name"), word_count).alias("word")


def _bloom_bit_mask() -> Column:
    name_hash = F.xxhash64("name", F.lit(1))
    mask = F.lit(0)
    for i in range(_BITS_PER_NAME):
        mask = mask.bitwiseOR(
            F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                _extract_bit_position(name_hash, i),
            )
        )
    return mask


def _extract_bit_position(name_hash: Column, index: int) -> Column:
    return F.shiftright(name_hash, 6 * index).bitwiseAND(63).cast("int")
