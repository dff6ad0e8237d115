"""Remove substrings that also occur in an earlier document, using a depth-limited radix sort of suffixes.

A *window* is the first ``min_bytes`` bytes of a suffix. Sorting suffixes only to that depth groups identical windows
together. To distribute the sort without shuffling each byte ``min_bytes`` times:

1. Documents are hash-partitioned into *blocks* of a few megabytes. Each window gets an *anchor* (a minimizer): the
   smallest hash among its half-length substrings. Identical windows share an anchor, as do most adjacent windows.
2. Anchors are counted across the corpus, in *shards*. If an anchor occurs only once, its windows are unique and need
   no sorting. Each shard assigns the remaining anchors to as few *buckets* as their count allows.
3. Adjacent windows with the same anchor are sent as one *segment* to the anchor's bucket, where their suffixes are
   sorted. Each block deduplicates its segments before sending them. To limit skew, windows with a hot anchor are
   routed individually by their own hash.
4. Buckets reply with masks of the windows that occur in an earlier document, and the blocks remove those windows.

Hashes are used only for partitioning. Duplicates are detected by comparing the actual bytes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    rolling_extreme,
)
from dropsift.llm.columns import repeat_rows, row_key
from dropsift.llm.spans import REMOVAL_FIELDS, merge_spans, remove_spans

BLOCK_BYTES = 3 * 2**20
HOT_ANCHOR_THRESHOLD = 20_000

# Small messages compress poorly. If a block's message to each shard would cover less than _TEXT_BYTES_PER_MESSAGE of
# text, fewer shards are used, each counting up to _BLOCKS_PER_SHARD blocks' worth of anchors.
_TEXT_BYTES_PER_MESSAGE = 4_096
_BLOCKS_PER_SHARD = 8

# Approximate distance in bytes between the anchors of 50-byte windows.
_ANCHOR_SPACING = 16

_WINDOWS_PER_SEGMENT = 32
_DIGIT_BYTES = 4
_WINDOW_BATCH_SIZE = 2**15
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Blocks, shards and buckets exchange messages of packed records, as Spark's per-row overhead exceeds a record's size.
_MESSAGE_SCHEMA = "receiver int, sender int, records binary"
_ANCHOR_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("lane", "u1"), ("crowded", "?")])
_DUPLICATE_MASK_DTYPE = np.dtype(
    [("number", "<u4"), ("repeated", "u1", (_WINDOWS_PER_SEGMENT // 8,))]
)


def remove_repeated_windows(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int | None = None,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes. ``kept`` is
    binary because a span can end inside a character. Matches are computed on the original input and never cross
    document boundaries. ``block_bytes`` (by default from ``compute_block_size``) and the hot anchor threshold
    ``crowded_anchor`` bound task memory and do not affect the result.

    Nothing is removed from null, empty or short texts. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Other columns are ignored. Empty input gives empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sizes = texts.groupBy(
        row_key(texts), F.zeroifnull(F.length("text")).alias("size")
    ).count()
    total_bytes, has_duplicates = sizes.agg(
        F.zeroifnull(F.sum(F.col("size") + min_bytes)), F.max("count") > 1
    ).first()
    block_bytes = block_bytes or compute_block_size(total_bytes)
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = min(
        max(
            block_bytes // _TEXT_BYTES_PER_MESSAGE,
            math.ceil(n_blocks / _BLOCKS_PER_SHARD),
        ),
        n_blocks,
    )
    stages = _DedupStages(min_bytes, n_blocks, n_shards, crowded_anchor)

    # All copies of a row would hash to the same block, so collapse any duplicates into one row with a count.
    texts = (
        texts.groupBy("doc_id", "text").count()
        if has_duplicates
        else texts.selectExpr("*", "1L AS count")
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    )

    def apply_by_receiver(stage: Callable, messages: DataFrame) -> DataFrame:
        return messages.groupBy("receiver").applyInArrow(
            lambda received: stage(received), _MESSAGE_SCHEMA
        )

    def apply_by_block(stage: Callable, messages: DataFrame, schema: str) -> DataFrame:
        cogrouped = (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(messages.groupBy("receiver"))
        )
        return cogrouped.applyInArrow(
            lambda block, received: stage(block, received), schema
        )

    anchor_counts = blocks.groupBy("block").applyInArrow(
        lambda block: stages.count_anchors(block), _MESSAGE_SCHEMA
    )
    shared_anchors = apply_by_receiver(stages.find_shared_anchors, anchor_counts)
    masks = apply_by_receiver(
        stages.sort_bucket,
        apply_by_block(stages.send_pieces, shared_anchors, _MESSAGE_SCHEMA),
    )
    replies = shared_anchors.withColumn("is_verdict", F.lit(False)).union(
        masks.withColumn("is_verdict", F.lit(True))
    )
    removals = apply_by_block(
        stages.cut, replies, f"doc_id long, {REMOVAL_FIELDS}, count long"
    )
    return repeat_rows(removals, "count").drop("count")


def compute_block_size(total_bytes: int) -> int:
    """Return the block size in bytes for a corpus: ``BLOCK_BYTES`` up to 600 GB, growing to 40 MB at 100 TB.

    A substring that occurs in every block sends one segment per block to a single bucket. The block size grows with
    the square root of the corpus size so that these never outnumber the segments in one block.
    """
    return max(BLOCK_BYTES, math.isqrt(total_bytes * _ANCHOR_SPACING) + 1)


def find_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find groups of suffixes that share their first ``depth`` bytes, using an MSD radix sort.

    Each pass sorts the tied suffixes by group and next digit, then drops those that have become unique.
    Returns indices into ``starts`` in sorted order, and the offset of each group within those indices.
    """
    digits = _read_numbers_at_each_byte(data, f">u{_DIGIT_BYTES}")
    tied = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = 8 * max(offset + _DIGIT_BYTES - depth, 0)
        keys = (
            group_ids << 8 * _DIGIT_BYTES | digits[starts[tied] + offset] >> excess_bits
        )
        order = np.argsort(keys)
        sizes = np.diff(find_run_starts(keys[order]), append=len(order))
        tied = tied[order[np.repeat(sizes > 1, sizes)]]
        group_ids = sizes_to_segment_ids(sizes[sizes > 1]).astype(np.uint64)
    return tied, find_run_starts(group_ids)


@dataclass(frozen=True)
class _DedupStages:
    """Per-block, per-shard and per-bucket stages. There are ``parts`` blocks and at most about as many buckets.

    A *lane* is a bucket's index within its shard: lane ``n`` of shard ``s`` is bucket ``s + n * shards``.
    """

    min_bytes: int
    parts: int
    shards: int
    crowded_anchor: int

    @property
    def piece(self) -> np.dtype:
        """The dtype of a segment record. ``content`` holds the window count, the windows' bytes, then zero padding."""
        content_field = ("content", "u1", (self.min_bytes + _WINDOWS_PER_SEGMENT,))
        return np.dtype([("number", "<u4"), ("first_id", "<i8"), content_field])

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        anchors, counts = np.unique(_Block(docs, self).anchors, return_counts=True)
        records = np.rec.fromarrays(
            [anchors.astype(np.uint32), counts], _ANCHOR_COUNT_DTYPE
        )
        return _pack_messages(records, anchors >> 32, docs["block"])

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        records, block_ids = _unpack_messages(messages, _ANCHOR_COUNT_DTYPE)
        anchor_ids = np.unique(records["tag"], return_inverse=True)[1]
        totals = np.bincount(anchor_ids, records["count"])[anchor_ids]
        lanes = records["tag"] % max(
            math.ceil(np.mean(totals > 1) * self.parts / self.shards), 1
        )
        replies = np.rec.fromarrays(
            [records["tag"], lanes, totals > self.crowded_anchor], _SHARED_ANCHOR_DTYPE
        )
        return _pack_messages(
            replies[totals > 1], block_ids[totals > 1], messages["receiver"]
        )

    def send_pieces(self, docs: pa.Table, shared: pa.Table) -> pa.Table:
        segments = _Segments(_Block(docs, self), shared, self)
        return _pack_messages(segments.distinct, segments.buckets, docs["block"])

    def sort_bucket(self, messages: pa.Table) -> pa.Table:
        records, block_ids = _unpack_messages(messages, self.piece)
        codes, unique_indices, first_ids = _factorize_rows(
            records["content"], records["first_id"]
        )
        content = records["content"][unique_indices]
        window_counts = content[:, 0].astype(np.int64)
        starts = concat_ranges(
            np.arange(len(content)) * content.shape[1] + 1, window_counts
        )
        tied, group_starts = find_equal_suffixes(
            content.ravel(), starts, self.min_bytes
        )

        segments, columns = np.divmod(starts[tied], content.shape[1])
        min_ids = np.repeat(
            np.minimum.reduceat(first_ids[segments], group_starts),
            np.diff(group_starts, append=len(tied)),
        )
        is_duplicate = np.zeros((len(content), _WINDOWS_PER_SEGMENT), bool)
        is_duplicate[segments, columns - 1] = min_ids < first_ids[segments]
        is_duplicate = (
            is_duplicate[codes] | (first_ids[codes] < records["first_id"])[:, None]
        )
        masks = np.rec.fromarrays(
            [records["number"], np.packbits(is_duplicate, axis=1)],
            _DUPLICATE_MASK_DTYPE,
        )
        has_duplicates = is_duplicate.any(axis=1)
        return _pack_messages(
            masks[has_duplicates], block_ids[has_duplicates], messages["receiver"]
        )

    def cut(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(docs, self)
        segments = _Segments(
            block, replies.filter(pc.invert(replies["is_verdict"])), self
        )
        starts = segments.repeated_windows(
            _unpack_messages(
                replies.filter(replies["is_verdict"]), _DUPLICATE_MASK_DTYPE
            )[0]
        )
        removal = remove_spans(
            block.data,
            block.bounds,
            *merge_spans(starts, starts + self.min_bytes, block.bounds),
        )
        table = pa.Table.from_struct_array(removal)
        return table.add_column(0, "doc_id", block.doc_ids).append_column(
            "count", block.counts
        )


class _Block:
    """A block's documents in deterministic order, and its runs of adjacent windows with the same anchor.

    An anchor stores its shard id in the upper 32 bits, and a tag identifying it within that shard in the lower 32.
    """

    def __init__(self, docs: pa.Table, stages: _DedupStages):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = docs["doc_id"]
        self.counts = docs["count"]
        self.data, self.bounds = flatten_bytes(docs["text"])
        self._eights = _read_numbers_at_each_byte(self.data, "<u8")

        change_points, minima = self._minima(stages.min_bytes)
        windows_end = np.maximum(
            self.bounds[1:] - stages.min_bytes + 1, self.bounds[:-1]
        )
        boundaries = np.sort(np.concatenate([change_points, self.bounds, windows_end]))
        boundaries = boundaries[find_run_starts(boundaries)]
        doc_indices = np.searchsorted(self.bounds, boundaries[:-1], "right") - 1
        within_doc = boundaries[:-1] < windows_end[doc_indices]
        self.starts = boundaries[:-1][within_doc]
        self.ends = boundaries[1:][within_doc]
        self.ids = self.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
            doc_indices[within_doc]
        ]
        self.anchors = _hash_to_address(
            minima[np.searchsorted(change_points, self.starts, "right") - 1],
            stages.shards,
        )

    def hashes(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        hashes = np.uint64(0)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = (
                hashes ^ hashes >> 29 ^ self._eights[offset:][starts]
            ) * _HASH_MULTIPLIER
        return hashes

    def _minima(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the minimum hash changes, and its new values. Batched for cache locality."""
        length = max(8, (min_bytes - 1) // 2)
        window_count = len(self.data) - min_bytes + 1
        change_points = [np.empty(0, np.int64)]
        minima = [np.empty(0, np.uint64)]
        for start in range(0, window_count, _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, window_count) + min_bytes - length
            rolling_min = rolling_extreme(
                np.minimum,
                self.hashes(slice(start, end), length),
                min_bytes - length + 1,
            )
            run_starts = find_run_starts(rolling_min)
            change_points.append(start + run_starts)
            minima.append(rolling_min[run_starts])
        return np.concatenate(change_points), np.concatenate(minima)


class _Segments:
    """A block's shared-anchor runs, split into segments. Stores the ``distinct`` segments and their occurrences."""

    def __init__(self, block: _Block, shared: pa.Table, stages: _DedupStages):
        records, shard_ids = _unpack_messages(shared, _SHARED_ANCHOR_DTYPE)
        anchors = shard_ids.astype(np.uint64) << 32 | records["tag"]
        buckets = shard_ids + records["lane"].astype(np.int64) * stages.shards
        anchor_ids = (
            pc.index_in(block.anchors, pa.array(anchors)).fill_null(-1).to_numpy()
        )
        shared_runs = np.flatnonzero(anchor_ids >= 0)
        stride = np.where(
            records["crowded"][anchor_ids[shared_runs]], 1, _WINDOWS_PER_SEGMENT
        )
        segments_per_run = -(
            (block.starts[shared_runs] - block.ends[shared_runs]) // stride
        )
        run_ids = np.repeat(shared_runs, segments_per_run)
        stride = np.repeat(stride, segments_per_run)
        self._starts = (
            block.starts[run_ids] + concat_ranges(0, segments_per_run) * stride
        )
        self._windows = np.minimum(stride, block.ends[run_ids] - self._starts)

        (width,) = stages.piece["content"].shape
        content = sliding_window_view(np.pad(block.data, (1, width)), width)[
            self._starts
        ]
        content *= np.arange(width) < (self._windows + stages.min_bytes)[:, None]
        content[:, 0] = self._windows
        self._numbers, unique_indices, first_ids = _factorize_rows(
            content, block.ids[run_ids]
        )
        self._is_later = first_ids[self._numbers] < block.ids[run_ids]

        self.distinct = np.rec.fromarrays(
            [np.arange(len(unique_indices)), first_ids, content[unique_indices]],
            stages.piece,
        )
        hash_buckets = (
            _hash_to_address(
                block.hashes(self._starts[unique_indices], stages.min_bytes),
                stages.parts,
            )
            >> 32
        )
        self.buckets = np.where(
            stride[unique_indices] == 1,
            hash_buckets.astype(np.int64),
            buckets[anchor_ids[run_ids[unique_indices]]],
        )

    def repeated_windows(self, masks: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets of windows that also occur in an earlier document, in any block."""
        is_duplicate = np.zeros((len(self.distinct), _WINDOWS_PER_SEGMENT), bool)
        is_duplicate[masks["number"]] = np.unpackbits(masks["repeated"], axis=1)
        is_valid = np.arange(_WINDOWS_PER_SEGMENT) < self._windows[:, None]
        segments, offsets = np.nonzero(
            (is_duplicate[self._numbers] | self._is_later[:, None]) & is_valid
        )
        return self._starts[segments] + offsets


def _hash_to_address(hashes: np.ndarray, n_receivers: int) -> np.ndarray:
    """Map each hash to an address with a receiver id in the upper 32 bits and more hash bits in the lower 32."""
    mixed = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER
    return (mixed >> 32) % n_receivers << 32 | mixed & 0xFFFFFFFF


def _read_numbers_at_each_byte(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.pad(data, (0, np.dtype(dtype).itemsize)), strides=1
    )


def _factorize_rows(
    content: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode matrix rows. Return each row's code, and one row index and the smallest id for each code."""
    encoded = to_binary_array(
        content.ravel(), np.arange(len(content) + 1) * content.shape[1]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    first_ids = np.full(len(encoded.dictionary), _NULL_ID_SENTINEL)
    unique_indices[codes] = np.arange(len(codes))
    np.minimum.at(first_ids, codes, ids)
    return codes, unique_indices, first_ids


def _pack_messages(
    records: np.ndarray, receivers: np.ndarray, sender_ids: pa.ChunkedArray
) -> pa.Table:
    """Pack records into one compressed message per receiver, using a columnar layout for better compression."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order]
    fields = [np.asarray(records)[name][order] for name in records.dtype.names]
    starts = find_run_starts(receivers)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(b"".join(field[start:end].tobytes() for field in fields))
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int32),
            "sender": pa.repeat(sender_ids[0], len(starts)),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all messages, and the sender of each record."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = [
        decompress(compressed) for compressed in messages["records"].to_pylist()
    ]
    counts = [len(payload) // dtype.itemsize for payload in payloads]
    records = np.empty(sum(counts), dtype)
    for name, (field_dtype, start) in dtype.fields.items():
        end = start + field_dtype.itemsize
        column = b"".join(
            payload[start * count : end * count]
            for payload, count in zip(payloads, counts)
        )
        records[name] = np.frombuffer(column, field_dtype)
    return records, np.repeat(messages["sender"].to_numpy(), counts)
