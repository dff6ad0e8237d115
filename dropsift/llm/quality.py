"""Score document quality with a support vector machine over naive Bayes features (NBSVM).

Word and word-shape n-grams are hashed into a fixed number of binary indicator features. Each indicator is scaled by
its log-count ratio between good and bad texts, and a linear model with hinge loss is fitted to the scaled vectors
by dual coordinate descent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from dropsift.llm.batches import (
    SLICE_BYTES,
    VECTOR_SCHEMA,
    to_binary_array,
    flatten_bytes,
    index_words,
    sizes_to_segment_ids,
    find_run_starts,
    slice_bounds,
    sum_vectors,
    sum_segments,
    make_text_udf,
    vector_to_rows,
)
from dropsift.operators.planning import repartition_small_scan
from dropsift.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000

# Approximate number of nonzero features per shard. Each shard is fitted in one task, and the models are averaged.
SHARD_INDICATORS = 4_000_000

# Word shapes use a separate hash space so that the many rare words cannot collide with them.
_WORD_BITS, _SHAPE_BITS = 18, 16
_NUM_FEATURES = 2**_WORD_BITS + 2**_SHAPE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A sigmoid with this slope maps the class margins -1 and +1 to scores of 0.02 and 0.98.
_SCORE_SLOPE = 4.0

_SCALING_BATCH_SIZE = 2**17
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1, higher being better. A null or wordless text has no n-grams and uses only the bias."""
        return make_text_udf(self._scores, "double", SLICE_BYTES // 2)(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        indices, offsets = _extract_hashed_features(texts)
        margins = (
            sum_segments(
                _scale_features(indices, offsets, self.ratios) * self.weights[indices],
                offsets,
            )
            + self.bias
        )
        return pa.array(0.5 + 0.5 * np.tanh(_SCORE_SLOPE / 2 * margins))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
    shard_indicators: int = SHARD_INDICATORS,
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    At most ``max_rows`` labels are sampled, by lowest id hash, which also bounds the broadcast size. ``cost`` is the
    SVM's C parameter, weighting hinge loss against L2 regularization. The model does not depend on partitioning.

    Labels with a null id or any other quality are ignored, and an id with conflicting labels counts as bad. Rows are
    deduplicated. Without any labelled text, every score is 0.5. Only ``doc_id`` and ``text`` are read from ``docs``.
    """
    valid_labels_df = labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    id_hash = F.xxhash64("doc_id")
    # Prefilter by hash so that the total number of rows the tasks send to the limit stays on the order of max_rows.
    candidates_df = doc_labels_df.filter(
        (id_hash / 2.0**64 + 0.5) * doc_labels_df.count() <= 2 * max_rows + 100
    )
    sampled_df = candidates_df.orderBy(id_hash, "doc_id").limit(max_rows)
    features_udf = make_text_udf(
        lambda texts: to_binary_array(*_extract_hashed_features(texts)),
        "binary",
        SLICE_BYTES // 2,
    )
    examples_df = materialize(
        repartition_small_scan(docs.select("doc_id", "text"))
        .join(F.broadcast(sampled_df), "doc_id")
        .select("doc_id", "good", features_udf("text").alias("slots"))
        .distinct()
    )
    counts = sum_vectors(
        examples_df.mapInArrow(_count_features_by_class, VECTOR_SCHEMA),
        2 * _NUM_FEATURES,
    ).reshape(2, _NUM_FEATURES)
    ratios = log_count_ratios(bad=counts[0], good=counts[1]).astype(np.float32)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("slots", "ascending")])
        indices, offsets = _unpack_features(shard["slots"])
        targets = np.where(shard["good"].to_numpy(), 1.0, -1.0)
        weights, bias = dual_coordinate_descent(
            indices,
            _scale_features(indices, offsets, ratios),
            offsets,
            targets,
            cost,
            _NUM_FEATURES,
        )
        return pa.Table.from_batches(
            [vector_to_rows(len(targets) * np.append(weights, [bias, 1]))]
        )

    num_shards = max(math.ceil(counts.sum() / shard_indicators), 1)
    shards = examples_df.withColumn(
        "shard", F.pmod(F.hash("doc_id", "slots"), F.lit(num_shards))
    ).groupBy("shard")
    sums = sum_vectors(shards.applyInArrow(fit_shard, VECTOR_SCHEMA), _NUM_FEATURES + 2)
    mean = sums[:-1] / max(sums[-1], 1)
    return QualityModel(
        ratios, mean[:-1].astype(np.float32), float(np.float32(mean[-1]))
    )


def log_count_ratios(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's relative frequency in good texts to that in bad texts.

    Smoothing is proportional to class size, so an unseen n-gram has a log ratio of zero.
    """
    bad_total = bad.sum() + 1
    good_total = good.sum() + 1
    smoothing = 1 / min(bad_total, good_total)
    return np.log((good / good_total + smoothing) / (bad / bad_total + smoothing))


def dual_coordinate_descent(
    indices: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    cost: float,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to sparse rows in CSR format and return its weights and bias.

    Minimises half the squared norm of the weights and bias plus ``cost`` times the hinge loss. Each step solves for
    one row's dual variable, clipped to ``[0, cost]``, and updates the weights accordingly.
    """
    rows = [
        (indices[start:end].astype(np.intp), values[start:end])
        for start, end in pairwise(offsets)
    ]
    hessian_diag = [row_values @ row_values + 1 for _, row_values in rows]
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            (feature_indices, row_values), target, dual = rows[i], targets[i], duals[i]
            gradient = target * (weights[feature_indices] @ row_values + bias) - 1
            duals[i] = min(max(dual - gradient / hessian_diag[i], 0.0), cost)
            if step := (duals[i] - dual) * target:
                weights[feature_indices] += step * row_values
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, concatenated, and the offsets that delimit the texts."""
    vocabulary, word_ids, offsets = index_words(texts)
    text_ids = sizes_to_segment_ids(np.diff(offsets))
    lowercase_words = (
        pc.ascii_lower(vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxh32_intdigest, lowercase_words), np.uint32, len(lowercase_words)
    )[word_ids]
    shapes = _shapes(vocabulary)[word_ids]
    shapes[1:] |= (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])

    features = [
        *_hash_ngrams(hashes, text_ids, longest=2, bits=_WORD_BITS),
        *(
            shape_features + 2**_WORD_BITS
            for shape_features in _hash_ngrams(
                shapes, text_ids, longest=3, bits=_SHAPE_BITS
            )
        ),
    ]
    features = np.sort(np.concatenate(features))
    features = features[find_run_starts(features)]
    return features.astype(np.uint32), np.searchsorted(
        features, np.arange(len(texts) + 1) << 32
    )


def _shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's shape as the character classes of its first byte and last two bytes.

    The lowest bit is reserved for flagging a repeated word.
    """
    char_classes = np.arange(256, dtype=np.uint32)
    for first, last, char_class in (b"aza", b"AZA", b"090", b"\x80\xffa"):
        char_classes[first : last + 1] = char_class
    data, offsets = flatten_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    return (
        char_classes[data[first]] << 24
        | char_classes[data[np.maximum(last - 1, first)]] << 16
        | char_classes[data[last]] << 8
    )


def _hash_ngrams(
    tokens: np.ndarray, text_ids: np.ndarray, longest: int, bits: int
) -> Iterator[np.ndarray]:
    """Yield one array per n-gram length, with the text id in the upper 32 bits and the feature index in the lower."""
    ngram_hashes = np.zeros(len(tokens) + 1, np.uint32)
    for offset in range(longest):
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 15 ^ tokens[offset:]
        ) * _HASH_MULTIPLIER
        start_text_ids = text_ids[: len(ngram_hashes)]
        yield (start_text_ids << 32 | ngram_hashes >> 32 - bits)[
            start_text_ids == text_ids[offset:]
        ]


def _scale_features(
    indices: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale the indicator features by their log-count ratios and L2-normalize each text's vector."""
    values = np.empty(len(indices))
    for start, end in slice_bounds(np.diff(offsets), _SCALING_BATCH_SIZE):
        batch_offsets = offsets[start : end + 1] - offsets[start]
        batch_values = values[offsets[start] : offsets[end]]
        batch_values[:] = ratios[indices[offsets[start] : offsets[end]]]
        norms = np.sqrt(sum_segments(batch_values**2, batch_offsets))
        batch_values /= np.repeat(np.where(norms > 0, norms, 1), np.diff(batch_offsets))
    return values


def _unpack_features(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(np.uint32), offsets // 4


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_FEATURES))
    for batch in batches:
        for label, mask in enumerate([pc.invert(batch["good"]), batch["good"]]):
            np.add.at(
                counts[label], _unpack_features(batch["slots"].filter(mask))[0], 1.0
            )
    yield vector_to_rows(counts.ravel())
