"""Tokenize texts into subword ids using a published byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from dropsift.errors import MissingInputError
from dropsift.llm.batches import IndexedWords, to_binary_array, flatten_bytes

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# BPE merging is quadratic in the length of a pre-token, so very long words are split into chunks.
_PRETOKENIZE_PATTERN = " ?[^ ]{1,64}| "


class SubwordTokenizer:
    """BPE tokenizer backed by a ``.tiktoken`` ranks file, by default ``DEFAULT_RANKS`` in ``TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks. The id after the last rank is the end-of-text token.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                f"Name a file of BPE ranks, or set TOKENIZER_DIR to the folder of {DEFAULT_RANKS}"
            )
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        self.size = max(self._parsed().values()) + 2
        self.dtype = np.min_scalar_type(self.size)
        self._loaded = None

    def encode(self, words: IndexedWords, cached_ids: pa.Array) -> pa.Array:
        """Return each text's ids as packed binary. ``cached_ids`` has each distinct word's ids, or null if uncached."""
        is_missing = cached_ids.is_null()
        ids_by_word = pc.replace_with_mask(
            cached_ids, is_missing, self.encode_words(words.distinct.filter(is_missing))
        )
        packed, word_offsets = flatten_bytes(ids_by_word.take(words.index))
        return to_binary_array(packed, word_offsets[words.bounds])

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word with a leading space and return its ids as packed binary."""
        encoding, is_word_start = self._tables
        buffer = flatten_bytes(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )[0].tobytes()
        ids = encoding.encode_to_numpy(
            buffer.decode(errors="replace"), disallowed_special=()
        ).astype(self.dtype)
        return to_binary_array(
            ids, np.append(np.flatnonzero(is_word_start[ids]), len(ids))
        )

    def __getstate__(self) -> dict:
        """Exclude the cached tables from pickling. Rebuilding them in each task is faster than transferring them."""
        return vars(self) | {"_loaded": None}

    def _parsed(self) -> dict[bytes, int]:
        lines = (line.rpartition(b" ") for line in self._ranks.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}

    @property
    def _tables(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The lazily built encoding and a mask of the token ids that start a word."""
        if self._loaded is None:
            ranks = self._parsed()
            is_word_start = np.zeros(self.size, bool)
            is_word_start[
                [rank for token, rank in ranks.items() if token.startswith(b" ")]
            ] = True
            encoding = tiktoken.Encoding(
                "subwords",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._loaded = encoding, is_word_start
        return self._loaded
