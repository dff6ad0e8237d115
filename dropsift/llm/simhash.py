"""Group near-duplicate documents by their SimHash fingerprints.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An inverted index from
(position, byte) to fingerprints counts the matching bytes of each pair, and the exact distance is computed only for
pairs that reach this minimum.

A single index would have only 2,048 posting lists, each growing with the corpus, so it is sharded by a prefix: the
first few bytes in which a pair can match. Prefix bytes count as matches, and each shard indexes the positions after
its prefix.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dropsift.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    slice_bounds,
    split_words,
    sum_segments,
    make_text_udf,
)
from dropsift.llm.columns import row_key, unique_column_name
from dropsift.operators.graph import with_connected_components
from dropsift.operators.planning import repartition_small_scan
from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize

SEED = 42

# Shards with more fingerprints than this are split into slices, and each pair of slices is processed as one tile.
SLICE_FINGERPRINTS = 4_096

_ENTRIES_PER_GROUP = 100_000
_PAIR_BATCH_SIZE = 2**20


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint by strict bitwise majority vote over the XXH64 hashes of the text's shingles.

    Shingles are consecutive ASCII-lowercased words joined by spaces, and every occurrence counts. A text with fewer
    than ``shingle_words`` words is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        SLICE_BYTES // 4,
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest id
    in the connected component. Null texts and texts with no words have fingerprint 0 and are linked like any other.
    A row with a null id can belong to a component but never supplies its id. Duplicate rows get identical results.
    Other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text, and only one copy
    of a duplicate row is kept.
    """
    key_col = unique_column_name(docs, "key")
    is_first = (F.col("key") == F.col("first.key")).alias("is_first")
    keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy(F.col("key").alias(key_col), is_first)
        .count()
    )
    # Materialize the keys so Spark knows their size and can broadcast them, if they fit, instead of shuffling texts.
    duplicate_keys = materialize(keys.filter("NOT is_first OR count > 1"))
    unique_docs = docs.join(
        duplicate_keys.select(key_col), row_key(docs) == F.col(key_col), "left_anti"
    )
    if (tied_keys := duplicate_keys.filter("is_first").select(key_col)).isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.withColumn(key_col, row_key(docs))
        .join(tied_keys, key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    shard_bytes: int | None = None,
    slice_size: int = SLICE_FINGERPRINTS,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect the same distinct fingerprints as all pairs within ``max_distance``.

    Each task emits a spanning forest of the pairs it verified, so a dense cluster does not produce all its pairs.
    ``shard_bytes`` and ``slice_size`` only affect partitioning. By default, the shard prefix grows to three bytes
    once two would make the average shard a large fraction of a slice.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6, so that linked fingerprints share two bytes"
        )
    count = fingerprints.count()
    shard_bytes = min(
        shard_bytes or (2 if count < 2**14 * slice_size else 3), 7 - max_distance
    )
    prefixes = list(combinations(range(max_distance + shard_bytes), shard_bytes))
    # A prefix never includes the most significant byte, so that byte can store the prefix id.
    shard_keys = [
        F.col("fingerprint")
        .bitwiseAND(sum(0xFF << 8 * position for position in prefix))
        .bitwiseOR(prefix_id << 56)
        for prefix_id, prefix in enumerate(prefixes)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_keys)).alias("shard")
    )
    hot_shards = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .filter("slices > 1")
    )

    n_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    tile_id = F.least(slice_id, "other") * n_slices + F.greatest(slice_id, "other")
    n_groups = max(
        math.ceil(count * len(prefixes) / _ENTRIES_PER_GROUP),
        entries.sparkSession.sparkContext.defaultParallelism,
    )

    def build_edges(table: pa.Table) -> pa.Table:
        return _build_spanning_edges(table, prefixes, max_distance)

    return (
        lookup_join(entries, hot_shards, ["shard"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select("fingerprint", "shard", tile_id.alias("tile"))
        .withColumn("group", F.pmod(F.xxhash64("shard", "tile"), F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(build_edges, "a long, b long")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of the ``first`` row in its group."""
    texts = repartition_small_scan(docs.select("doc_id", "text"))
    rows = materialize(
        texts.select(
            row_key(texts).alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_fingerprints(distinct, max_distance).select(
        F.col("a").cast("string"), F.col("b").cast("string")
    )
    nodes = materialize(
        with_connected_components(
            distinct.withColumn("node", F.col("fingerprint").cast("string")), edges
        )
    )
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    members = lookup_join(
        nodes.select("fingerprint", "component"), representatives, ["component"]
    )
    return lookup_join(rows, members.drop("component"), ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, text_offsets = split_words(pc.ascii_lower(texts))
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    word_bytes, word_offsets = flatten_bytes(
        pc.binary_join_element_wise(words, empty, space)
    )
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(text_offsets[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(text_offsets[1:], shingle_counts)
    )

    buffer = word_bytes.tobytes()
    spans = zip(word_offsets[starts].tolist(), (word_offsets[ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], SEED) for start, end in spans], np.uint64
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    for bit in range(64):
        votes = sum_segments(hashes >> bit & 1, shingle_offsets, np.uint64)
        fingerprints |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _build_spanning_edges(
    entries: pa.Table, prefixes: list[tuple[int, ...]], max_distance: int
) -> pa.Table:
    """Filter each tile's pairs by matching bytes, verify their distance, and link each fingerprint to its root."""
    entries = entries.sort_by([("shard", "ascending"), ("tile", "ascending")])
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    shards = entries["shard"].to_numpy()
    tile_ids = sizes_to_offsets(
        (np.diff(shards) != 0) | (np.diff(entries["tile"].to_numpy()) != 0)
    )
    prefix_ends = np.array([prefix[-1] for prefix in prefixes])[shards >> 56]
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))

    for left, right in _iter_candidate_pairs(fingerprints, tile_ids, prefix_ends):
        disconnected = roots[node_ids[left]] != roots[node_ids[right]]
        pairs, match_counts = np.unique(
            left[disconnected] * len(node_ids) + right[disconnected], return_counts=True
        )
        left, right = np.divmod(
            pairs[len(prefixes[0]) + match_counts >= 8 - max_distance], len(node_ids)
        )
        verified = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_components(
            roots, node_ids[left[verified]], node_ids[right[verified]]
        )

    is_non_root = roots != np.arange(len(nodes))
    return pa.table(
        {
            "a": nodes[is_non_root].view(np.int64),
            "b": nodes[roots[is_non_root]].view(np.int64),
        }
    )


def _iter_candidate_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, prefix_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of entry pairs, once per shared posting list. All occurrences of a pair are in the same batch."""
    positions, entry_ids = np.nonzero(np.arange(8)[:, None] > prefix_ends)
    byte_values = (fingerprints.view(np.int64)[entry_ids] >> 8 * positions) & 0xFF
    index_keys = (tile_ids[entry_ids] * 8 + positions) * 256 + byte_values
    order = np.argsort(index_keys, kind="stable")
    postings = entry_ids[order]
    starts = find_run_starts(index_keys[order])
    sizes = np.diff(starts, append=len(order))
    pair_counts = np.repeat(starts + sizes, sizes) - np.arange(len(order)) - 1

    posting_indices = np.flatnonzero(pair_counts)
    posting_indices = posting_indices[np.argsort(postings[posting_indices])]
    entry_offsets = np.append(
        find_run_starts(postings[posting_indices]), len(posting_indices)
    )
    for start, end in slice_bounds(
        sum_segments(pair_counts[posting_indices], entry_offsets, np.int64),
        _PAIR_BATCH_SIZE,
    ):
        batch = posting_indices[entry_offsets[start] : entry_offsets[end]]
        yield np.repeat(postings[batch], pair_counts[batch]), postings[
            concat_ranges(batch + 1, pair_counts[batch])
        ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
