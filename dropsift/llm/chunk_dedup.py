"""Deduplicate passages using content-defined chunking, keeping the first occurrence of each chunk.

Chunk boundaries are placed at local maxima of a rolling gear hash. Each boundary depends only on the few dozen bytes
around it, so a passage is chunked the same way regardless of its position or of any text inserted before it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    iter_text_slices,
    rolling_extreme,
    make_text_udf,
)
from dropsift.llm.columns import row_key
from dropsift.llm.spans import REMOVAL_FIELDS, merge_spans, remove_spans
from dropsift.operators.planning import repartition_small_scan, with_columns_no_inline
from dropsift.operators.skew import lookup_join

_GEAR_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 32 - _GEAR_BITS for byte in range(256)],
    np.uint16,
)
_CHUNKS_SCHEMA = (
    "array<struct<start: int, end: int, high: long, low: long, seen_in_text: boolean>>"
)
_NULL_ID_SENTINEL = 2**63 - 1


def chunk_documents(
    docs: DataFrame, radius: int = 24, max_chunk: int = 256
) -> DataFrame:
    """Return one row per chunk: document ``key``, byte ``start`` and ``end``, and digest as ``high`` and ``low``.

    A boundary has the highest hash within ``radius`` bytes, so chunks average twice that size. Regions without a
    local maximum are split about every ``max_chunk`` bytes. Boundaries never split a character. ``seen_in_text``
    flags duplicates of an earlier chunk in the same text. Null and empty texts produce no chunks.
    """
    if not 0 < radius < max_chunk:
        raise ValueError("radius must be positive and less than max_chunk")
    chunk_udf = make_text_udf(
        partial(_chunk_texts, radius=radius, max_chunk=max_chunk),
        _CHUNKS_SCHEMA,
        SLICE_BYTES // 8,
    )
    texts = repartition_small_scan(docs.select("doc_id", "text"))
    return with_columns_no_inline(texts, key=row_key(texts)).select(
        "key", F.inline(chunk_udf("text"))
    )


def remove_repeated_chunks(
    docs: DataFrame, min_bytes: int = 80, radius: int = 24, max_chunk: int = 256
) -> DataFrame:
    """Remove runs of at least ``min_bytes`` of chunks that occur earlier in the same text or under a smaller id.

    Shorter runs are treated as common phrases and kept. Up to one chunk may remain at either end of a passage.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the remaining ``text``.

    Null texts become empty strings. Rows with the same id, including duplicate rows, are not deduplicated against
    each other, and null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", "text")
    chunks = chunk_documents(texts, radius, max_chunk)
    sort_key = F.coalesce(F.col("key.doc_id"), F.lit(_NULL_ID_SENTINEL))
    duplicate_digests = (
        chunks.groupBy("high", "low")
        .agg(F.min(sort_key).alias("first_id"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicate_spans = (
        lookup_join(chunks, duplicate_digests, ["high", "low"])
        .filter(F.col("seen_in_text") | (sort_key > F.col("first_id")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("repeats"))
    )

    @F.arrow_udf(REMOVAL_FIELDS)
    def remove_duplicates(batch: pa.Array, spans: pa.Array) -> pa.Array:
        results, offset = [], 0
        for text_slice in iter_text_slices(batch):
            results.append(
                _remove_duplicate_runs(
                    text_slice, spans[offset : offset + len(text_slice)], min_bytes
                )
            )
            offset += len(text_slice)
        return pa.concat_arrays(results)

    return (
        texts.join(duplicate_spans, row_key(texts) == F.col("key"), "left")
        .select("doc_id", remove_duplicates("text", "repeats").alias("cut"))
        .select(
            "doc_id",
            "cut.n_bytes",
            "cut.n_removed",
            "cut.spans",
            F.col("cut.kept").cast("string").alias("text"),
        )
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + gear[byte]`` at each byte.

    Old bytes shift out of the hash, so it can be computed in a few passes that each double the window.
    """
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int, max_chunk: int
) -> np.ndarray:
    """Return the byte offsets of all chunk boundaries in the concatenated texts."""
    # Zero-pad between texts so that each text's boundaries are independent of its neighbours in the batch.
    pad = radius + _GEAR_BITS
    padded = np.insert(data, np.repeat(offsets, pad), 0)
    hashes = compute_gear_hashes(padded)[:-1] * ~_is_utf8_continuation(padded[1:])
    window_max = rolling_extreme(np.maximum, hashes, radius)
    center = hashes[radius:-radius]
    peaks = (
        np.flatnonzero(
            (center > window_max[: -radius - 1]) & (center >= window_max[radius + 1 :])
        )
        + radius
        + 1
    )
    rows = np.searchsorted(
        offsets[1:-1] + pad * np.arange(1, len(offsets) - 1), peaks, "right"
    )
    boundaries = np.sort(
        np.concatenate(
            [
                offsets,
                np.clip(peaks - pad * (rows + 1), offsets[rows], offsets[rows + 1]),
            ]
        )
    )

    chunk_counts = -(-np.diff(boundaries) // max_chunk)
    boundaries = (
        np.repeat(boundaries[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * max_chunk
    )
    text_starts = offsets[np.searchsorted(offsets, boundaries, "right") - 1]
    for _ in range(3):
        boundaries -= _is_utf8_continuation(data[boundaries]) & (
            boundaries > text_starts
        )
    return np.append(boundaries[find_run_starts(boundaries)], len(data))


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _chunk_texts(texts: pa.Array, radius: int, max_chunk: int) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    boundaries = _find_chunk_boundaries(data, offsets, radius, max_chunk)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            to_binary_array(data, boundaries).to_numpy(zero_copy_only=False),
        )
    )
    high, low = np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2).T
    list_offsets = np.searchsorted(boundaries, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))

    order = np.argsort(low, kind="stable")
    seen = np.zeros(len(order), bool)
    seen[order[1:]] = np.all(
        [
            column[order[1:]] == column[order[:-1]]
            for column in (high, low, text_starts)
        ],
        axis=0,
    )
    start = (boundaries[:-1] - text_starts).astype(np.int32)
    end = (boundaries[1:] - text_starts).astype(np.int32)
    chunks = pa.record_batch(
        {"start": start, "end": end, "high": high, "low": low, "seen_in_text": seen}
    )
    return pa.ListArray.from_arrays(
        pa.array(list_offsets, pa.int32()), chunks.to_struct_array()
    )


def _remove_duplicate_runs(
    texts: pa.Array, duplicate_spans: pa.Array, min_bytes: int
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_starts = np.repeat(
        offsets[:-1], duplicate_spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        text_starts + field.to_numpy() for field in duplicate_spans.flatten().flatten()
    )
    starts, ends = merge_spans(starts, ends, offsets)
    meets_min_bytes = ends - starts >= min_bytes
    return remove_spans(data, offsets, starts[meets_min_bytes], ends[meets_min_bytes])
