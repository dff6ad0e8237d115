"""Detect credentials in text, using regex rules for known formats and a randomness score for other tokens.

Two first-order character-level Markov models, one for random strings and one for ordinary identifiers, are trained on
labelled samples. A token is flagged as a secret if it is much more likely under the first model than the second.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.llm.batches import (
    VECTOR_SCHEMA,
    flatten_bytes,
    iter_text_slices,
    sum_vectors,
    make_text_udf,
    vector_to_rows,
)
from dropsift.operators.planning import repartition_small_scan
from dropsift.sources.scratch import materialize

# Maps each kind of secret to a regex that captures it in group 1, and the minimum length of that capture.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"
KINDS = (*RULES, RANDOM_KIND)

# Tokens are runs of these characters. Those of at least MIN_SAMPLE_LENGTH are used as training samples.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
MIN_SAMPLE_LENGTH = 12

_ALPHABET = "".join(CHARACTER_CLASSES)
_START_STATE = len(_ALPHABET)
_BYTE_TO_STATE = np.array(
    [(_ALPHABET + chr(byte)).index(chr(byte)) for byte in range(256)]
)
_COUNTS_SHAPE = (2, _START_STATE + 1, _START_STATE + 1)

# Interpolation weights for the character-level, class-level and uniform transition probabilities.
_BY_CHARACTER, _BY_CLASS, _EVEN = 0.7, 0.29, 0.01


class Finding(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Flags tokens of at least ``min_length`` that are ``2 ** min_bits`` times more likely under the random model."""

    log_ratios: np.ndarray
    min_length: int = 16
    min_bits: float = 10.0

    def findings(self, text: Column | str, *, whole_matches: bool = False) -> Column:
        """Return each secret's ``kind``, ``start`` and ``end`` in code points, sorted by start, then ``KINDS`` order.

        All rule matches are included, even if they overlap. The models only score tokens that overlap no rule match.
        Null and empty texts have no findings. With ``whole_matches``, an assignment starts at its keyword instead of
        its value.
        """
        arrow_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        scan = _with_prefilter(
            partial(self.scan, whole_matches=whole_matches),
            self.min_length,
            [],
            arrow_type,
        )
        return make_text_udf(
            scan, "array<struct<kind: string, start: long, end: long>>"
        )(text)

    def redact(self, docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
        """Replace each contiguous span of secrets in ``text`` with ``placeholder``, updating ``n_chars`` if present.

        Rows without findings, including null texts, are unchanged. Ids and other columns are passed through.
        """

        def redact_text(text: str) -> str | None:
            parts, cursor = [], 0
            for _, start, end in self.scan(text):
                if start > cursor or not parts:
                    parts += [text[cursor:start], placeholder]
                cursor = max(cursor, end)
            return "".join(parts) + text[cursor:] if parts else None

        redacted = make_text_udf(
            _with_prefilter(redact_text, self.min_length, None, pa.string()), "string"
        )("text")
        updates = {
            "text": F.coalesce(redacted, "text"),
            "n_chars": F.coalesce(F.length(redacted), "n_chars"),
        }
        return docs.withColumns(
            {name: value for name, value in updates.items() if name in docs.columns}
        )

    def scan(self, text: str, *, whole_matches: bool = False) -> list[Finding]:
        secrets = find_rule_matches(text)
        findings = (
            find_rule_matches(text, whole_matches=True)
            if whole_matches and secrets
            else list(secrets)
        )
        for token in _find_unmatched_tokens(text, secrets, self.min_length):
            if self.log_likelihood_ratio(token[0]) >= self.min_bits:
                findings.append(Finding(RANDOM_KIND, *token.span()))
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def log_likelihood_ratio(self, token: str) -> float:
        """Return the log-likelihood ratio in bits. Positive values mean the token looks random."""
        states = _BYTE_TO_STATE[np.frombuffer(token.encode(), np.uint8)]
        return float(
            self.log_ratios[np.append(_START_STATE, states[:-1]), states].sum()
        )


def train_scanner(samples: DataFrame, **thresholds: float) -> SecretScanner:
    """Train both models on the ``sample`` and ``is_secret`` columns. ``thresholds`` are passed to the scanner.

    Rows with a null are ignored, and duplicate rows are counted each time. A model with no samples falls back to a
    uniform distribution over characters.
    """
    labelled = samples.select("sample", "is_secret")
    counts = sum_vectors(
        labelled.mapInArrow(_count_transitions, VECTOR_SCHEMA),
        int(np.prod(_COUNTS_SHAPE)),
    )
    ordinary_probs, random_probs = map(
        _transition_probabilities, counts.reshape(_COUNTS_SHAPE)
    )
    return SecretScanner(np.log2(random_probs / ordinary_probs), **thresholds)


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Generate samples for ``train_scanner`` from an unlabelled corpus.

    Rule matches are labelled as secrets and all other long tokens as ordinary. Because the rules cover few alphabets,
    each secret is augmented with its Base64-encoded SHA-256 and an uppercase copy of that encoding.
    """
    arrow_type = pa.list_(pa.struct({"sample": pa.string(), "is_secret": pa.bool_()}))
    extract_samples = _with_prefilter(
        _extract_samples, MIN_SAMPLE_LENGTH, [], arrow_type
    )
    samples_udf = make_text_udf(
        extract_samples, "array<struct<sample: string, is_secret: boolean>>"
    )
    digest = F.base64(F.unhex(F.sha2("sample", 256)))
    variants = F.when(
        F.col("is_secret"), F.array("sample", digest, F.upper(digest))
    ).otherwise(F.array("sample"))
    samples = repartition_small_scan(docs.select("text")).select(
        F.inline(samples_udf("text"))
    )
    # Materialize the samples so that counting them does not need a second Python worker alongside each text reader.
    return materialize(samples.select(F.explode(variants).alias("sample"), "is_secret"))


def find_rule_matches(text: str, *, whole_matches: bool = False) -> list[Finding]:
    """Return each rule's leftmost non-overlapping matches, excluding those below its minimum length."""
    return [
        Finding(kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def _token_pattern(min_length: int) -> str:
    return f"[{_ALPHABET}]{{{min_length},}}"


def _find_unmatched_tokens(
    text: str, findings: list[Finding], min_length: int
) -> list[re.Match]:
    """Return the tokens that do not overlap any finding."""
    covered = bytearray(len(text))
    for _, start, end in findings:
        covered[start:end] = b"\1" * (end - start)
    return [
        token
        for token in re.finditer(_token_pattern(min_length), text)
        if covered.find(1, *token.span()) < 0
    ]


def _extract_samples(text: str) -> list[tuple[str, bool]]:
    findings = find_rule_matches(text)
    negatives = [
        (token[0], False)
        for token in _find_unmatched_tokens(text, findings, MIN_SAMPLE_LENGTH)
    ]
    return negatives + [(text[start:end], True) for _, start, end in findings]


def _with_prefilter(
    func: Callable[[str], object],
    min_length: int,
    default: object,
    return_type: pa.DataType,
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``func`` in a fast regex prefilter, so it only runs on texts that match a rule or contain a long token."""
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in RULES.values()), _token_pattern(min_length)]
    )

    def apply(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            results[index] = func(
                texts[index].as_buffer().to_pybytes().decode(errors="replace")
            )
        return pa.array(results, return_type)

    return apply


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count transitions per label. Characters outside the alphabet reset to the start state, delimiting tokens."""
    counts = np.zeros(_COUNTS_SHAPE).reshape(2, -1)
    for batch in batches:
        for label, mask in enumerate(
            [pc.invert(batch["is_secret"]), batch["is_secret"]]
        ):
            for samples in iter_text_slices(batch["sample"].filter(mask)):
                data, offsets = flatten_bytes(samples)
                states = _BYTE_TO_STATE[data]
                prev_states = np.append(_START_STATE, states)
                prev_states[offsets] = _START_STATE
                counts[label] += np.bincount(
                    prev_states[:-1] * (_START_STATE + 1) + states,
                    minlength=counts.shape[1],
                )
    yield vector_to_rows(counts.ravel())


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate the probability of each character given each state. Rare states back off to their character class."""
    sizes = [len(characters) for characters in CHARACTER_CLASSES]
    classes = np.repeat(np.arange(len(sizes) + 1), [*sizes, 1])
    same_class = (classes[:, None] == classes).astype(float)
    counts = counts[:, :_START_STATE]
    class_weights = same_class[:_START_STATE, :_START_STATE] / np.repeat(sizes, sizes)

    def smooth(observed: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (observed + _START_STATE * prior) / (
            observed.sum(axis=1, keepdims=True) + _START_STATE
        )

    class_probs = smooth(same_class @ counts @ class_weights, 1 / _START_STATE)
    return (
        _BY_CHARACTER * smooth(counts, class_probs)
        + _BY_CLASS * class_probs
        + _EVEN / _START_STATE
    )
