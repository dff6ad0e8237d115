"""Regular expressions for Spark that match any one of many literal terms."""

from collections.abc import Iterable
from itertools import groupby

_NEVER_MATCH = "(?!)"


def build_terms_regex(terms: Iterable[str]) -> str:
    """Build a Java regex that matches any of the terms, with common prefixes factored into a trie.

    Matching follows one branch per character, whereas a flat alternation would try every term at every position.
    """
    sorted_terms = sorted(set(terms))
    return _build_trie_pattern(sorted_terms) if sorted_terms else _NEVER_MATCH


def _build_trie_pattern(sorted_terms: list[str]) -> str:
    branches = [
        _escape_char(first_char) + _build_trie_pattern([term[1:] for term in group])
        for first_char, group in groupby(
            (term for term in sorted_terms if term), key=lambda term: term[0]
        )
    ]
    if sorted_terms[0] == "":
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _escape_char(character: str) -> str:
    return (
        character
        if character.isascii() and character.isalnum()
        else f"\\x{{{ord(character):x}}}"
    )
