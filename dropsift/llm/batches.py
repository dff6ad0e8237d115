"""Helpers for processing batches of texts as flat Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input texts, so Spark batches are processed in slices of this size.
SLICE_BYTES = 2**21

# Vectors are serialized as rows of _VECTOR_ROW_WIDTH entries each.
VECTOR_SCHEMA = "row int, entries array<double>"
_VECTOR_ROW_WIDTH = 16


class IndexedWords(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` values, each word's ``index``, and per-text offsets in ``bounds``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each exceeding ``target_size`` by at most its last item's size."""
    return pairwise(
        [*find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size), len(sizes)]
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes without splitting a text. Nulls become empty strings."""
    for start, end in slice_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    ):
        yield texts[start:end].fill_null("")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of texts. ``func`` must return one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``, as delimited by ``offsets``."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buf, pa.py_buffer(values.view(np.uint8))],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words if is_word.all() else words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def index_words(texts: pa.Array) -> IndexedWords:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return IndexedWords(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment delimited by ``offsets``, giving 0 for empty ones. The last offset must be ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def rolling_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``window_size`` values in a logarithmic number of passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def vector_to_rows(vector: np.ndarray) -> pa.RecordBatch:
    """Serialize a vector as ``VECTOR_SCHEMA`` rows, omitting all-zero rows."""
    matrix = np.pad(
        vector.astype(np.float64), (0, -len(vector) % _VECTOR_ROW_WIDTH)
    ).reshape(-1, _VECTOR_ROW_WIDTH)
    row_ids = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
    offsets = np.arange(len(row_ids) + 1, dtype=np.int32) * _VECTOR_ROW_WIDTH
    return pa.record_batch(
        {
            "row": row_ids,
            "entries": pa.ListArray.from_arrays(offsets, matrix[row_ids].ravel()),
        }
    )


def sum_vectors(df: DataFrame, size: int) -> np.ndarray:
    """Sum the ``vector_to_rows`` output of any number of tasks in Spark, so the driver collects only one vector."""
    entries = F.array(*(F.sum(F.col("entries")[i]) for i in range(_VECTOR_ROW_WIDTH)))
    sums = df.groupBy("row").agg(entries.alias("entries")).toArrow()
    matrix = np.zeros((size // _VECTOR_ROW_WIDTH + 1, _VECTOR_ROW_WIDTH))
    matrix[sums["row"].to_numpy()] = (
        pc.list_flatten(sums["entries"]).to_numpy().reshape(-1, _VECTOR_ROW_WIDTH)
    )
    return matrix.ravel()[:size]
