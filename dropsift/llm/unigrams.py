"""Count the words in a corpus and score texts with a unigram model, as a baseline for stronger models.

A text's tokens are its ASCII-lowercased words followed by one end-of-text token, represented by the empty string.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.llm.batches import (
    SLICE_BYTES,
    IndexedWords,
    index_words,
    iter_text_slices,
    sum_segments,
)
from dropsift.sources.scratch import materialize

SMOOTHING = 0.1

# Limits on the number and length of the most frequent words sent to every task. Other words are looked up by a join.
MAX_COMMON_WORDS = 2**19
_MAX_COMMON_WORD_BYTES = 24

# Words repeat more often in larger slices, which amortizes the cost of processing each distinct word.
WORD_SLICE_BYTES = 4 * SLICE_BYTES

PARTIAL_SCORE_SCHEMA = "struct<n_words: long, n_common: long, common_sum: double, other_words: array<string>>"

_END_TOKEN = ""


class UnigramModel:
    """Token counts for the training data's ``text`` column, stored in a table because they grow with the corpus.

    ``common`` is a bounded subset of the most frequent words that is sent to every task.
    """

    def __init__(self, train_docs: DataFrame, max_common_words: int = MAX_COMMON_WORDS):
        partial_counts = train_docs.select("text").mapInArrow(
            _count_tokens, "word string, count long"
        )
        self.counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        is_end = F.col("word") == _END_TOKEN
        is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
        # Counts fall into at most a few hundred log-scale tiers. Common words are the top tiers that fit the limit.
        tier = F.when(is_short & ~is_end, F.floor(4 * F.log2("count"))).otherwise(0)
        sum_exprs = (
            F.zeroifnull(F.sum(count))
            for count in ("count", F.when(is_end, F.col("count")))
        )
        tiers = sorted(
            self.counts.groupBy(tier).agg(F.count("*"), *sum_exprs).collect(),
            reverse=True,
        )
        self.distinct, self.total, self._ends = (
            sum(row[column] for row in tiers) for column in (1, 2, 3)
        )
        excluded_tiers = (
            row[0]
            for row, n_words in zip(tiers, accumulate(row[1] for row in tiers))
            if n_words > max_common_words
        )
        self.common = (
            self.counts.filter(tier > next(excluded_tiers, 0))
            .toArrow()
            .sort_by([("count", "descending")])
        )

    def finish(self, partial_scores: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and the log10 ``base_score`` from partial scores.

        Each input row must have a unique ``row_no`` and its partial score in ``tally``.
        """
        other_scores = (
            partial_scores.select(
                "row_no", F.explode("tally.other_words").alias("word")
            )
            .join(self.counts.hint("shuffle_hash"), "word")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_other"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("other_sum"),
            )
        )
        n_tokens = F.col("tally.n_words") + 1
        n_known = (
            F.col("tally.n_common") + F.zeroifnull("n_other") + int(self._ends > 0)
        )
        # Every token starts at the out-of-vocabulary score, and known tokens add an adjustment to it.
        oov_score = math.log10(
            SMOOTHING / (self.total + SMOOTHING * (self.distinct + 1))
        )
        adjustment = (
            F.col("tally.common_sum")
            + F.zeroifnull("other_sum")
            + math.log10(self._ends / SMOOTHING + 1)
        )
        results = {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": n_tokens * oov_score + adjustment,
        }
        return (
            partial_scores.join(other_scores, "row_no", "left")
            .withColumns(results)
            .select("row_no", *results)
        )


def compute_partial_scores(words: IndexedWords, common_counts: pa.Array) -> pa.Array:
    """Score each text's common words and collect the remaining words for ``UnigramModel.finish`` to look up.

    ``common_counts`` holds the count of each distinct word that is common, and null for the others. Returns one
    ``PARTIAL_SCORE_SCHEMA`` struct per text.
    """
    counts = common_counts.fill_null(0).to_numpy()
    other_indices = np.flatnonzero((counts == 0).take(words.index))
    other_offsets = np.searchsorted(other_indices, words.bounds)
    other_words = pa.ListArray.from_arrays(
        pa.array(other_offsets, pa.int32()),
        words.distinct.take(words.index[other_indices]),
    )
    fields = {
        "n_words": np.diff(words.bounds),
        "n_common": np.diff(words.bounds - other_offsets),
        "common_sum": sum_segments(
            np.log10(counts / SMOOTHING + 1).take(words.index), words.bounds
        ),
        "other_words": other_words,
    }
    return pa.record_batch(fields).to_struct_array()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})
        for texts in iter_text_slices(batch["text"], WORD_SLICE_BYTES):
            words = index_words(pc.ascii_lower(texts))
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.index)}
            )
