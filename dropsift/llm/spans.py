"""Merge and remove byte spans in a batch of texts stored in one contiguous buffer."""

import numpy as np
import pyarrow as pa

from dropsift.llm.batches import to_binary_array, sizes_to_offsets

REMOVAL_FIELDS = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text. ``starts`` and ``ends`` must both be sorted ascending."""
    if not len(starts):
        return starts, ends
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    is_boundary[np.searchsorted(starts, offsets)] = True
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StructArray:
    """Remove already merged spans and return each text's ``REMOVAL_FIELDS``, with spans relative to that text."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(starts, offsets)
    cumulative_removed = sizes_to_offsets(ends - starts)[span_offsets]
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    fields = {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "spans": pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
        "kept": to_binary_array(data[keep_mask], offsets - cumulative_removed),
    }
    return pa.record_batch(fields).to_struct_array()
