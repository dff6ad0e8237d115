"""Find label pairs with similar trigram sets, using MinHash LSH followed by exact verification."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsift.functions.names import character_ngrams, fingerprint, first_label
from dropsift.operators.planning import with_columns_no_inline
from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize

GRAM_LENGTH = 3

# False negative rate for a pair exactly at the threshold. The rate is much lower for more similar pairs.
MISS_RATE = 0.03

# Each task compares about this many labels with the rest of their block. A bucket up to this size is a single
# block. Larger buckets are split into blocks first, without losing any pairs.
SLICE_LABELS = 2000

# Target number of labels per task, small enough to sort their buckets in memory.
TASK_LABELS = 50_000

# Number of salts used when counting the members of a bucket.
COUNT_SHARES = 16


def find_similar_labels(
    domains: DataFrame, threshold: float = 0.7, band_length: int = 4
) -> DataFrame:
    """Return pairs of first labels, in code point order, with a trigram Jaccard index of at least ``threshold``.

    Each pair includes its exact ``similarity``. A small fraction of pairs may be missed, independently of the other
    names in the input. A larger ``band_length`` needs more bands for the same recall but yields fewer false
    positive candidates, which pays off with millions of labels or more.
    """
    if not 0 < threshold < 1 or band_length < 1:
        raise ValueError(
            "The threshold lies between 0 and 1, and a band holds at least one value"
        )
    labels = (
        domains.select(first_label("name").alias("label"))
        .filter(F.length("label") >= GRAM_LENGTH)
        .distinct()
    )
    labels = materialize(labels)
    num_partitions = max(
        domains.sparkSession.sparkContext.defaultParallelism,
        math.ceil(labels.count() / TASK_LABELS),
    )
    sketches = materialize(
        _build_sketches(labels.repartition(num_partitions), band_length, threshold)
    )
    members = sketches.select(
        "label", "size", "parity", F.explode("buckets").alias("bucket")
    )

    skewed = materialize(_find_skewed_buckets(members, num_partitions))
    # Both sides of the self-join reuse this shuffle.
    unskewed = members.join(skewed, "bucket", "left_anti").repartition(
        num_partitions, "bucket"
    )
    pairs = _find_similar_pairs(unskewed, unskewed, ["bucket"], threshold)
    if not skewed.isEmpty():
        blocks = materialize(
            _split_by_rare_trigrams(
                materialize(members.join(skewed, "bucket", "left_semi")), threshold
            )
        )
        pairs = pairs.union(
            _find_similar_pairs(
                *_salt_for_self_join(blocks), ["bucket", "gram", "slice"], threshold
            )
        )
    return pairs.distinct()


def _grams(label_col: str) -> Column:
    return F.array_distinct(character_ngrams(F.col(label_col), GRAM_LENGTH))


def _build_sketches(labels: DataFrame, band_length: int, threshold: float) -> DataFrame:
    """Return each label's trigram set ``size``, ``parity`` bitmap (each trigram flips a bit) and LSH ``buckets``."""
    hashed = with_columns_no_inline(
        labels, hashes=F.transform(_grams("label"), lambda gram: F.xxhash64(gram))
    )
    return hashed.select(
        "label",
        F.size("hashes").alias("size"),
        F.expr(
            "aggregate(hashes, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram & 63)))"
        ).alias("parity"),
        _lsh_bucket_keys(F.col("hashes"), band_length, threshold).alias("buckets"),
    )


def _lsh_bucket_keys(gram_hashes: Column, band_length: int, threshold: float) -> Column:
    """Return one bucket key per band of the MinHash signature."""
    band_count = math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**band_length)))
    seeds = np.random.default_rng(0).integers(
        2**64, size=(band_count, band_length, 2), dtype=np.uint64
    )

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        starts = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        keys = np.zeros((band_count, len(hash_sets)), np.uint64)
        for key, band in zip(keys, seeds):
            for mask, factor in band:
                key += np.minimum.reduceat(
                    (hashes ^ mask) * (factor | np.uint64(1)), starts
                ) * (mask | np.uint64(1))
        offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * band_count
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys(gram_hashes)


def _find_skewed_buckets(members: DataFrame, num_partitions: int) -> DataFrame:
    """Return all buckets with more than ``SLICE_LABELS`` members, and possibly some just below that size.

    Most buckets hold a single label, so map-side aggregation would only waste memory.
    """
    salted = members.select(
        "bucket", F.pmod(F.xxhash64("label"), F.lit(COUNT_SHARES)).alias("share")
    )
    counts = (
        salted.repartition(num_partitions, "bucket", "share")
        .groupBy("bucket", "share")
        .count()
    )
    return (
        counts.filter(F.col("count") * COUNT_SHARES > SLICE_LABELS)
        .select("bucket")
        .distinct()
    )


def _split_by_rare_trigrams(members: DataFrame, threshold: float) -> DataFrame:
    """Split buckets into blocks keyed by each member's rarest trigrams within its bucket (prefix filtering).

    Similar labels have most of their trigrams in common, so they must share at least one of these.
    """
    keyed = members.withColumn("key", fingerprint(F.col("label")))
    grams = keyed.select(
        "bucket", "key", "size", F.explode(_grams("label")).alias("gram")
    )
    counted = lookup_join(
        grams, grams.groupBy("bucket", "gram").count(), ["bucket", "gram"]
    )
    rarity = F.row_number().over(
        Window.partitionBy("bucket", "key").orderBy("count", "gram")
    )
    max_unmatched = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9)
    prefix = counted.withColumn("rarity", rarity).filter(
        (F.col("rarity") <= max_unmatched + 1) & (F.col("count") > 1)
    )
    return (
        prefix.select("bucket", "key", "gram", "count")
        .join(keyed, ["bucket", "key"])
        .drop("key")
    )


def _salt_for_self_join(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a side salted by ``slice`` and a side replicated per salt, to spread large blocks across tasks."""
    num_salts = F.ceil(F.col("count") / SLICE_LABELS)
    return (
        blocks.withColumn("slice", F.pmod(F.xxhash64("label"), num_salts)),
        blocks.withColumn("slice", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _find_similar_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str], threshold: float
) -> DataFrame:
    """Return similar label pairs that match on ``join_keys``. Candidates are verified before any further shuffle.

    The Hamming distance between two parity bitmaps is a lower bound on the number of differing trigrams. This prunes
    most candidates, with no false negatives, before their trigrams are computed.
    """
    left, right = (
        side.select(
            *join_keys,
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("label", "size", "parity")
            ),
        )
        for side, suffix in ((left, "a"), (right, "b"))
    )
    total_size = F.col("size_a") + F.col("size_b")
    hamming_distance = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b")))
    may_be_similar = hamming_distance <= total_size * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )
    pairs = left.join(right, join_keys).filter(
        may_be_similar & (F.col("label_a") < F.col("label_b"))
    )
    pairs = with_columns_no_inline(
        pairs, shared=F.size(F.array_intersect(_grams("label_a"), _grams("label_b")))
    )
    similarity = F.col("shared") / (total_size - F.col("shared"))
    return pairs.filter(similarity >= threshold).select(
        "label_a", "label_b", similarity.alias("similarity")
    )
