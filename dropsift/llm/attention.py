"""A causal self-attention language model in NumPy, small enough to be trained on every token of a corpus.

It has one layer with one head and a learned relative position bias. Texts are split into overlapping windows: the
leading tokens of a window only provide context, and each remaining token is a target in exactly one window. The
output is a two-level hierarchical softmax (class, then symbol within the class), about a hundred logits per token.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dropsift.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    sum_segments,
)

# Maximum number of windows per training step and per scoring batch.
STEP_WINDOWS = 768
_SCORING_WINDOWS = 3_200

# Batches are processed in tiles that fit in the CPU cache, where matrix multiplication is twice as fast.
_TILE_WINDOWS = 256
_TILE_LOGITS = 60_000

# Work in base 2 because exp2 is faster than exp.
_BITS_PER_NAT = math.log2(math.e)
_MAX_AFFINITY = 30.0 * _BITS_PER_NAT


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: an even embedding ``width``, and windows of ``context`` tokens advancing by ``stride``.

    Up to ``symbols`` of the most frequent subwords get their own embedding. The rest share one symbol and split its
    probability in proportion to their counts, so every subword can be predicted.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    symbols: int = 4096
    classes: int = 32

    def __post_init__(self):
        if (
            min(astuple(self)) < 1
            or self.stride > self.context
            or self.width % 2
            or self.classes > 254
        ):
            raise ValueError(f"{self} is not a possible model")


class AttentionModel:
    """A language model initialized to the unigram distribution of ``counts``. The last subword is the EOS token.

    All trainable parameters are stored in the flat vector ``weights``.
    """

    def __init__(self, counts: np.ndarray, shape: Architecture):
        self.shape = shape
        top_ids = np.argsort(-counts, kind="stable")[
            : min(shape.symbols, np.count_nonzero(counts), len(counts) - 1)
        ]
        self._padding = len(top_ids) + 1
        self._symbol = np.full(
            len(counts), len(top_ids), np.min_scalar_type(self._padding)
        )
        self._symbol[top_ids] = np.arange(len(top_ids))
        smoothed = counts + (np.count_nonzero(counts == 1) + 1) / len(counts)
        mass = np.bincount(self._symbol, smoothed)
        self._log_share = np.log(smoothed / mass[self._symbol]).astype(np.float32)

        # Balancing classes by the sum of square-root counts minimizes the number of logits per token.
        sqrt_mass = np.sqrt(mass)
        starts = find_run_starts(
            (
                (np.cumsum(sqrt_mass) - sqrt_mass) / sqrt_mass.sum() * shape.classes
            ).astype(int)
        )
        self._class_bounds = np.append(starts, len(mass))
        self._class = np.repeat(
            np.arange(len(starts) + 1, dtype=np.uint8),
            [*np.diff(self._class_bounds), 1],
        )
        self._member = np.arange(len(mass) + 1) - self._class_bounds[self._class]
        self._distance = np.arange(shape.context - shape.stride, shape.context)[
            :, None
        ] - np.arange(shape.context)

        self._shapes = {
            "embedding": (len(mass) + 1, shape.width),
            "query_key": (shape.width, shape.width),
            "value": (shape.width, shape.width),
            "distance": (shape.context,),
            "output": (len(mass) + len(starts), shape.width),
        }
        self._pair_places = np.arange((len(mass) + 1) * shape.width // 2).reshape(
            len(mass) + 1, -1
        )
        num_params = sum(map(math.prod, self._shapes.values()))
        self.weights = (
            np.random.default_rng(0).normal(0, 0.1, num_params).astype(np.float32)
        )
        params = self._parts(self.weights)
        class_mass = np.add.reduceat(mass, starts)
        params["distance"][:] = -0.5 * abs(np.arange(shape.context) - 1)
        params["output"][:] = 0
        params["output"][:, -1] = np.log(
            np.append(mass / class_mass[self._class[:-1]], class_mass / mass.sum())
        )

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split concatenated texts into windows of ``context + 1`` symbols and return them with per-text offsets.

        Each text is prefixed with EOS tokens and followed by one. Its last window is padded; padding is not predicted.
        """
        stride = self.shape.stride
        prefix = self.shape.context - self.shape.stride + 1
        lengths = np.diff(offsets)
        window_counts = lengths // stride + 1
        bases = sizes_to_offsets(window_counts * stride + prefix)
        stream = np.full(bases[-1], self._padding, self._symbol.dtype)
        segments = np.column_stack(
            [np.full_like(lengths, prefix), lengths, window_counts * stride - lengths]
        )
        stream[
            np.repeat(np.tile([False, True, False], len(lengths)), segments.ravel())
        ] = self._symbol.take(token_ids)
        stream[bases[:-1, None] + np.arange(prefix)] = stream[
            bases[:-1] + prefix + lengths
        ] = self._symbol[-1]
        starts = (
            np.repeat(bases[:-1], window_counts)
            + concat_ranges(0, window_counts) * stride
        )
        return sliding_window_view(stream, self.shape.context + 1)[
            starts
        ], sizes_to_offsets(window_counts)

    def log_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each text, including its EOS token."""
        windows, window_offsets = self.windows(token_ids, offsets)
        batches = (
            windows[start : start + _SCORING_WINDOWS]
            for start in range(0, len(windows), _SCORING_WINDOWS)
        )
        window_log_probs = np.concatenate(
            [self.evaluate(batch).sum(axis=1, dtype=np.float64) for batch in batches]
        )
        log_shares = (
            sum_segments(self._log_share.take(token_ids), offsets) + self._log_share[-1]
        )
        return sum_segments(window_log_probs, window_offsets) + log_shares

    def evaluate(self, windows: np.ndarray) -> np.ndarray:
        """Return the log probabilities of the last ``stride`` symbols of each window, with 0 for padding."""
        return self._forward(windows).log_probabilities().reshape(len(windows), -1)

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, ``-evaluate(windows).sum()``, for the weights."""
        gradient, tape = np.zeros_like(self.weights), []
        grads = self._parts(gradient)
        get_hidden_grad = self._forward(windows, tape).gradient(grads["output"])
        # A complex view accumulates two embedding columns in a single pass.
        complex_dtype = np.result_type(gradient, np.complex64)
        for inputs, rows, backward in reversed(tape):
            d_inputs, d_mask = backward(get_hidden_grad(rows), grads)
            idx = self._pair_places.take(inputs, axis=0)
            np.add.at(
                grads["embedding"].view(complex_dtype).ravel(),
                idx.ravel(),
                d_inputs.view(complex_dtype).ravel(),
            )
            np.add.at(grads["distance"], self._distance.ravel(), d_mask)
        return gradient

    def _forward(self, windows: np.ndarray, tape: list | None = None) -> "_OutputLayer":
        params = self._parts(self.weights)
        stride = self.shape.stride
        mask = np.exp(params["distance"])[self._distance] * (self._distance >= 0)
        inputs = windows[:, :-1]
        targets = windows[:, -stride:].astype(np.intp).ravel()
        hidden = np.empty((len(targets), self.shape.width), self.weights.dtype)
        for start in range(0, len(windows), _TILE_WINDOWS):
            tile = inputs[start : start + _TILE_WINDOWS].astype(np.intp)
            rows = slice(start * stride, (start + len(tile)) * stride)
            backward = _attention_forward(tile, params, mask, hidden[rows])
            if tape is not None:
                tape.append((tile, rows, backward))
        classes_and_members = self._class.take(targets), self._member.take(targets)
        return _OutputLayer(
            params["output"], self._class_bounds, hidden, *classes_and_members
        )

    def _parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into named views shaped like the model's parameters."""
        views, start = {}, 0
        for name, shape in self._shapes.items():
            views[name] = vector[start : start + math.prod(shape)].reshape(shape)
            start += math.prod(shape)
        return views


class _OutputLayer:
    """Two-level hierarchical softmax. ``weights`` has one row per symbol, followed by one row per class.

    Targets are sorted by class, with padding last. Each softmax is then computed in *blocks*: a slice of the weight
    rows times a slice of the hidden states. Level 0 predicts the class and level 1 the symbol within that class.
    ``members`` holds each target's index within its class.
    """

    def __init__(
        self,
        weights: np.ndarray,
        offsets: np.ndarray,
        states: np.ndarray,
        classes: np.ndarray,
        members: np.ndarray,
    ):
        order = np.argsort(classes, kind="stable")
        self._weights = weights
        self._states = states.take(order, axis=0)
        self._back = np.empty_like(order)
        self._columns = np.arange(len(order))
        self._back[order] = self._columns
        classes = classes.take(order)
        row_offsets = np.searchsorted(
            classes, np.arange(len(offsets), dtype=classes.dtype)
        ).tolist()
        self._count, offsets = row_offsets[-1], offsets.tolist()

        softmaxes = [(0, (offsets[-1], len(weights)), (0, self._count))]
        softmaxes += [
            (1, *class_ranges)
            for class_ranges in zip(pairwise(offsets), pairwise(row_offsets))
        ]
        self._blocks = [
            (level, low, high, start, min(start + max_rows, row_end))
            for level, (low, high), (row_start, row_end) in softmaxes
            for max_rows in [max(_TILE_LOGITS // (high - low), 1)]
            for start in range(row_start, row_end, max_rows)
        ]
        self._wanted = classes.astype(np.intp), members.take(order)

    def log_probabilities(self) -> np.ndarray:
        probs = np.ones(len(self._states), self._states.dtype)
        for (
            _,
            _,
            state_rows,
            exp_logits,
            normalizer,
            target_indices,
        ) in self._softmaxes():
            probs[state_rows] *= exp_logits.take(target_indices) / normalizer
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny)).take(self._back)

    def gradient(self, d_weights: np.ndarray) -> Callable[[slice], np.ndarray]:
        """Accumulate the weight gradient in ``d_weights`` and return a function from a row slice to state gradients."""
        d_states = np.empty_like(self._states)
        d_states[self._count :] = 0
        for (
            level,
            weight_rows,
            state_rows,
            exp_logits,
            normalizer,
            target_indices,
        ) in self._softmaxes():
            exp_logits /= normalizer
            exp_logits.ravel()[target_indices] -= 1
            d_weights[weight_rows] += exp_logits @ self._states[state_rows]
            if level == 0:
                np.matmul(
                    exp_logits.T, self._weights[weight_rows], out=d_states[state_rows]
                )
            else:
                d_states[state_rows] += exp_logits.T @ self._weights[weight_rows]
        return lambda rows: d_states.take(self._back[rows], axis=0)

    def _softmaxes(
        self,
    ) -> Iterator[tuple[int, slice, slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's level, weight rows, state rows, exp(logits), per-state sums and flat target indices."""
        base2_weights = self._weights * _BITS_PER_NAT
        ones = np.ones(len(self._weights), self._weights.dtype)
        states_t = np.empty(self._states.shape[::-1], self._states.dtype)
        for level, low, high, start, end in self._blocks:
            if level == 0:
                states_t[:, start:end] = self._states[start:end].T
            scores = base2_weights[low:high] @ states_t[:, start:end]
            np.exp2(scores, out=scores)
            target_indices = self._wanted[level][start:end] * (end - start)
            target_indices += self._columns[: end - start]
            yield level, slice(low, high), slice(start, end), scores, ones[
                low:high
            ].dot(scores), target_indices


def _attention_forward(
    inputs: np.ndarray, params: dict, mask: np.ndarray, hidden: np.ndarray
) -> Callable:
    """Write the states of each window's last positions to ``hidden``. ``mask`` is a multiplicative attention mask.

    Returns a backward function that can be called only once. Given the gradient of the hidden states, it accumulates
    the layer's weight gradients and returns the gradients of the input embeddings and of the log mask.

    With a single head, the query and key matrices can be fused and the value projection applied last. Idle arrays
    are reused as scratch buffers to reduce cache traffic.
    """
    (batch_size, context), stride = inputs.shape, len(hidden) // len(inputs)
    by_window = (batch_size, stride, -1)
    by_token = (len(hidden), -1)
    # Multiplying by a matrix of ones gives each entry its row sum faster than a reduction and a broadcast.
    ones = np.ones((context, context), hidden.dtype)

    keys = params["embedding"].take(inputs, axis=0)
    keys_t = keys.mT.copy()
    query_inputs = keys[:, -stride:].reshape(by_token)
    attention = (
        np.matmul(
            query_inputs, params["query_key"] * _BITS_PER_NAT, out=hidden
        ).reshape(by_window)
        @ keys_t
    )
    np.exp2(attention.clip(-_MAX_AFFINITY, _MAX_AFFINITY, out=attention), out=attention)
    attention *= mask
    attention /= (attention.reshape(by_token) @ ones).reshape(by_window)
    attended = (attention @ keys).reshape(by_token)
    np.matmul(attended, params["value"], out=hidden)
    hidden += query_inputs
    np.tanh(hidden, out=hidden)
    # Fix the last unit at 1 so the last column of the output weights acts as a bias.
    hidden[:, -1] = 1

    def backward(d_hidden: np.ndarray, grads: dict) -> tuple[np.ndarray, np.ndarray]:
        d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads["value"] += attended.T @ d_hidden
        d_attended = np.matmul(d_hidden, params["value"].T.copy(), out=hidden).reshape(
            by_window
        )
        d_scores = d_attended @ keys_t
        d_keys = np.matmul(attention.mT, d_attended, out=keys_t.reshape(keys.shape))
        d_scores *= attention
        d_scores -= np.multiply(
            attention,
            (d_scores.reshape(by_token) @ ones).reshape(by_window),
            out=attention,
        )
        d_queries = np.matmul(d_scores, keys, out=d_attended).reshape(by_token)
        grads["query_key"] += query_inputs.T @ d_queries
        d_hidden += np.matmul(d_queries, params["query_key"].T.copy(), out=attended)
        queries = np.matmul(query_inputs, params["query_key"], out=hidden).reshape(
            by_window
        )
        d_keys += np.matmul(d_scores.mT, queries, out=keys)
        d_keys.reshape(batch_size, -1)[
            :, -d_hidden.size // batch_size :
        ] += d_hidden.reshape(batch_size, -1)
        return d_keys, np.ones(batch_size, hidden.dtype) @ d_scores.reshape(
            batch_size, -1
        )

    return backward


class Trainer:
    """RMSProp trainer. Batch size grows and learning rate decays with the number of windows ``seen`` so far."""

    def __init__(self, model: AttentionModel, learning_rate: float, seen: int = 0):
        self.model = model
        self.rate = learning_rate
        self.seen = seen
        self._squares = np.zeros_like(model.weights)
        self._steps = 0

    def learn(self, windows: np.ndarray) -> None:
        """Train for one epoch over the shuffled windows."""
        windows = windows.take(
            np.random.default_rng(self.seen).permutation(len(windows)), axis=0
        )
        while len(windows):
            batch_size = min(32 + self.seen // 128, STEP_WINDOWS)
            batch = windows[:batch_size]
            windows = windows[batch_size:]
            self._step(self.model.gradient(batch))
            self.seen += len(batch)

    def _step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        ema_weight = max(1 / self._steps, 0.01)
        scratch = gradient * gradient
        scratch += 1e-2
        scratch -= self._squares
        scratch *= ema_weight
        self._squares += scratch
        gradient /= np.sqrt(self._squares, out=scratch)
        gradient *= self.rate / math.sqrt(1 + self.seen / 20_000)
        self.model.weights -= gradient
