"""Train a causal self-attention model on a corpus and score every document with it.

Texts are tokenized into subword ids once. Training makes a single pass over all windows of the training documents,
split into phases: each task trains a copy of the shared weights on its partition, and the results are averaged.
"""

import copy
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.llm.attention import Architecture, AttentionModel, Trainer
from dropsift.llm.batches import (
    VECTOR_SCHEMA,
    flatten_bytes,
    index_words,
    iter_text_slices,
    sum_vectors,
    make_text_udf,
    vector_to_rows,
)
from dropsift.llm.subwords import SubwordTokenizer
from dropsift.llm.unigrams import (
    MAX_COMMON_WORDS,
    PARTIAL_SCORE_SCHEMA,
    WORD_SLICE_BYTES,
    UnigramModel,
    compute_partial_scores,
)
from dropsift.operators.planning import repartition_small_scan
from dropsift.sources.scratch import materialize

# Cumulative percentage of documents trained on by the end of each phase. The early phases are short so that the
# tasks settle on a shared hidden representation before their weights diverge.
PHASE_ENDS = (4, 24, 100)

LEARNING_RATE = 0.03


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    ranks_path: str | None = None,
    architecture: Architecture = Architecture(),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score all rows.

    Returns ``doc_id`` and ``held_out``; the unigram model's ``n_tokens``, ``n_known``, ``train_tokens`` and
    ``base_score``; and the attention model's ``score``, ``n_subwords`` and per-subword ``perplexity``. Scores are
    log10 probabilities of the whole text, including the end-of-text token. ``ranks_path`` is the vocabulary path
    passed to ``SubwordTokenizer``. The weights, and therefore the scores, vary slightly with partitioning.

    A null or empty text contains only the end-of-text token. A null ``held_out`` is treated as true. Each row is a
    separate example for training and scoring, regardless of its id or duplicates. Without training rows, all
    subwords are equally likely. Other columns are ignored.
    """
    tokenizer = SubwordTokenizer(ranks_path)
    texts_df = repartition_small_scan(
        docs.select(
            "doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out")
        )
    )
    unigram_model = UnigramModel(texts_df.filter("NOT held_out"), common_words)
    prepared_df = texts_df.withColumn(
        "prepared", _make_encode_udf(tokenizer, unigram_model.common)("text")
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(100))
    phase = sum((hash_bucket >= end).cast("int") for end in PHASE_ENDS)
    row_id = F.monotonically_increasing_id()
    encoded_df = prepared_df.select(
        "doc_id", "held_out", "prepared.*", row_id.alias("row_no"), phase.alias("phase")
    )
    encoded_df = materialize(encoded_df, partition_by=["phase"])
    model = train_attention_model(
        encoded_df.filter("NOT held_out"), tokenizer.size, architecture
    )

    dtype = tokenizer.dtype
    log_prob_udf = make_text_udf(
        lambda ids: pa.array(model.log_probabilities(*_unpack_token_ids(ids, dtype))),
        "double",
    )
    scored_df = encoded_df.select(
        "row_no",
        "doc_id",
        "held_out",
        (log_prob_udf("ids") / math.log(10)).alias("score"),
        (F.length("ids") / dtype.itemsize + 1).cast("long").alias("n_subwords"),
    )
    return scored_df.join(
        unigram_model.finish(encoded_df.select("row_no", "tally")), "row_no"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        F.pow(10.0, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )


def train_attention_model(
    encoded_df: DataFrame, vocabulary_size: int, architecture: Architecture
) -> AttentionModel:
    """Train an attention model on the packed token ``ids``, using each row in its assigned ``phase``."""
    count_fn = partial(_count_subwords, vocabulary_size=vocabulary_size)
    counts = sum_vectors(
        encoded_df.select("ids").mapInArrow(count_fn, VECTOR_SCHEMA), vocabulary_size
    )
    model = AttentionModel(counts, architecture)
    windows_seen = 0
    for phase in range(len(PHASE_ENDS)):
        train_fn = partial(
            _train_partition,
            shared=model,
            seen=windows_seen,
            dtype=np.min_scalar_type(vocabulary_size),
        )
        phase_df = encoded_df.filter(F.col("phase") == phase).select("ids")
        sums = sum_vectors(
            phase_df.mapInArrow(train_fn, VECTOR_SCHEMA), len(model.weights) + 2
        )
        num_windows, num_tasks = sums[-2:]
        if num_windows:
            model.weights, windows_seen = (sums[:-2] / num_windows).astype(
                np.float32
            ), windows_seen + int(num_windows / num_tasks)
    return model


def _make_encode_udf(
    tokenizer: SubwordTokenizer, common_word_counts: pa.Table
) -> Callable[[str], Column]:
    """Build a UDF that returns packed token ``ids`` and partial unigram scores (``tally``).

    Common words are tokenized once, up front.
    """
    common_words = common_word_counts["word"].combine_chunks()
    counts = common_word_counts["count"].combine_chunks()
    token_ids = tokenizer.encode_words(common_words)

    def encode_batch(texts: pa.Array) -> pa.Array:
        words = index_words(pc.ascii_lower(texts))
        # Build the hash table on the batch's words, which are the smaller side, then invert the mapping.
        indices = np.full(len(words.distinct) + 1, -1)
        indices[pc.index_in(common_words, words.distinct).fill_null(-1).to_numpy()] = (
            np.arange(len(common_words))
        )
        indices = pa.array(indices[:-1], mask=indices[:-1] < 0)
        fields = {
            "ids": tokenizer.encode(words, token_ids.take(indices)),
            "tally": compute_partial_scores(words, counts.take(indices)),
        }
        return pa.record_batch(fields).to_struct_array()

    return make_text_udf(
        encode_batch, f"ids binary, tally {PARTIAL_SCORE_SCHEMA}", WORD_SLICE_BYTES
    )


def _unpack_token_ids(
    packed: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // dtype.itemsize


def _count_subwords(
    batches: Iterator[pa.RecordBatch], vocabulary_size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary_size)
    for batch in batches:
        counts[-1] += len(batch)
        for packed in iter_text_slices(batch["ids"]):
            counts += np.bincount(
                _unpack_token_ids(packed, np.min_scalar_type(vocabulary_size))[0],
                minlength=len(counts),
            )
    yield vector_to_rows(counts)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    shared: AttentionModel,
    seen: int,
    dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield ``[weights * num_windows, num_windows, 1]``. The trailing 1 counts the task."""
    trainer = Trainer(copy.deepcopy(shared), LEARNING_RATE, seen)
    for batch in batches:
        for packed in iter_text_slices(batch["ids"]):
            trainer.learn(shared.windows(*_unpack_token_ids(packed, dtype))[0])
    if num_windows := trainer.seen - seen:
        yield vector_to_rows(
            np.append(
                trainer.model.weights.astype(np.float64) * num_windows, [num_windows, 1]
            )
        )
