"""Word segmentation for individual domain names."""

import math
from collections.abc import Mapping

# Costs are negative log probabilities. An unknown word incurs a fixed penalty plus a per-character cost.
_UNKNOWN_WORD_COST = 5.0
_LETTER_COST = 2.8
_NUMBER_COST = 1.0


def split_words(text: str, word_costs: Mapping[str, float]) -> list[str]:
    """Return the minimum-cost segmentation of the text into known words, numbers and unknown words."""
    best_splits = [(0.0, 0)]
    word_lengths = {len(word) for word in word_costs}
    best_unknown, number_start = (math.inf, 0), 0
    for end, character in enumerate(text, start=1):
        cost, start = min(
            best_unknown, (best_splits[-1][0] + _UNKNOWN_WORD_COST, end - 1)
        )
        candidate = best_unknown = (cost + _LETTER_COST, start)
        if character.isdigit():
            candidate = min(
                candidate, (best_splits[number_start][0] + _NUMBER_COST, number_start)
            )
        else:
            number_start = end
        for start in (end - length for length in word_lengths if length <= end):
            if (cost := word_costs.get(text[start:end])) is not None:
                candidate = min(candidate, (best_splits[start][0] + cost, start))
        best_splits.append(candidate)

    words, end = [], len(text)
    while end:
        start = best_splits[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]
