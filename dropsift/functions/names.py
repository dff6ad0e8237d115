"""Column expressions for domain names. Names are stored verbatim; these derive the forms used for comparison."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropsift.schemas import ID_TYPE, TARGET_TLDS

_DIGEST_LENGTH = 64


def name_id(name: Column | str) -> Column:
    """Return a deterministic id: the first 64 bits of the name's MD5 hash as an unsigned integer."""
    return F.conv(F.substring(F.md5(name), 1, 16), 16, 10).cast(ID_TYPE)


def has_tld(name: Column, tlds: Sequence[str] = TARGET_TLDS) -> Column:
    """Check whether the name ends with any of the TLDs. Case and trailing whitespace are significant."""
    return reduce(operator.or_, (name.endswith(tld) for tld in tlds), F.lit(False))


def extract_tld(name: Column, tlds: Sequence[str] = TARGET_TLDS) -> Column:
    """Return the first matching TLD, or ``other`` if none matches."""
    return F.coalesce(
        *(F.when(name.endswith(tld), tld) for tld in tlds), F.lit("other")
    )


def normalize_for_blocklist(name: Column | str) -> Column:
    """Lowercase the name and strip its last dot and everything after it, for blocklist matching."""
    return F.regexp_replace(F.lower(name), r"\.[^.]*+\z", "")


def first_label(name: Column | str) -> Column:
    """Return the lowercased name up to its first dot."""
    return F.substring_index(F.lower(name), ".", 1)


def canonical_name(name: Column | str) -> Column:
    """Trim and lowercase the name, then strip a trailing dot and a leading ``www.``."""
    normalized = F.lower(F.btrim(name, F.lit(" \t\r\n")))
    return F.regexp_replace(F.regexp_replace(normalized, r"\.\z", ""), r"\Awww\.", "")


def fingerprint(text: Column) -> Column:
    """Return an identifying key of at most 64 characters: the text itself if under 64 bytes, otherwise its SHA-256.

    Jobs that emit one row per character use this key to avoid quadratic data growth on very long names.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def character_ngrams(
    text: Column, min_length: int, max_length: int | None = None
) -> Column:
    """Return the n-gram of up to ``max_length`` code points at each position with at least ``min_length`` left."""
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{{min_length},{max_length or min_length}}}))."), 1
    )
