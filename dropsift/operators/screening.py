"""Screen names against a blocklist of literal terms."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.functions.names import fingerprint, normalize_for_blocklist
from dropsift.functions.patterns import build_terms_regex
from dropsift.operators.planning import repartition_small_scan
from dropsift.operators.skew import lookup_join

MODES = ("substring", "token")

# A blocklist within both limits is inlined into the plan as a regex. Otherwise it is matched with a join.
MAX_INLINE_TERMS = 20_000
MAX_INLINE_LENGTH = 100

_SEPARATORS = ("-", ".")


def load_blocklist(lines: DataFrame) -> DataFrame:
    """Return the distinct, non-empty blocklist terms, trimmed of spaces and lowercased."""
    return _normalize_terms(lines).distinct()


class Blocklist:
    """Matches blocklist terms against the ``name`` column of any DataFrame.

    A small blocklist is compiled into a single regex, so screening needs no shuffle. A large one is joined against
    the substrings of each name. Both strategies produce the same results.
    """

    def __init__(self, lines: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        self.terms = load_blocklist(lines)
        self._lines = lines
        self._max_inline_terms = max_inline_terms

    def flag(
        self,
        df: DataFrame,
        output_column: str = "censored",
        *,
        mode: str = "substring",
        min_length: int = 1,
        text: Column | None = None,
    ) -> DataFrame:
        """Flag rows whose ``text`` contains a term of at least ``min_length``. ``output_column`` is never null.

        ``text`` defaults to the lowercased name without its last label. In ``token`` mode, the term must be
        delimited on each side by a hyphen, a dot, or the start or end of the text.
        """
        if mode not in MODES:
            raise ValueError(f"The mode is one of {', '.join(MODES)}, not {mode!r}")
        text = normalize_for_blocklist("name") if text is None else text
        if self._inline_terms is not None:
            pattern = build_terms_regex(
                term for term in self._inline_terms if len(term) >= min_length
            )
            if mode == "token":
                pattern = f"(?<![^-.]){pattern}(?![^-.])"
            return df.withColumn(output_column, text.rlike(pattern).eqNullSafe(True))

        matches = self._matches(df, text, text).filter(F.length("term") >= min_length)
        if mode == "token":
            matches = matches.filter("is_token")
        flagged = matches.select("_key", F.lit(True).alias("_flagged")).distinct()
        joined = lookup_join(
            df.withColumn("_key", fingerprint(text)), flagged, ["_key"], "left"
        )
        return joined.withColumn(output_column, F.isnotnull("_flagged")).drop(
            "_key", "_flagged"
        )

    def term_hits(self, domains: DataFrame) -> DataFrame:
        """Count the names that contain each term as a substring, as a whole token, and as their only matching term."""
        names = repartition_small_scan(domains.select("name"))
        matches_per_name = (
            self._matches(names, F.col("name"), normalize_for_blocklist("name"))
            .groupBy("_key")
            .agg(
                F.collect_set("term").alias("terms"),
                F.collect_set(F.when(F.col("is_token"), F.col("term"))).alias("tokens"),
            )
        )
        hits = (
            matches_per_name.withColumn("term", F.explode("terms"))
            .groupBy("term")
            .agg(
                F.count("*").alias("hits"),
                F.count_if(F.array_contains("tokens", F.col("term"))).alias(
                    "token_hits"
                ),
                F.count_if(F.size("terms") == 1).alias("sole_hits"),
            )
        )
        return self.terms.join(hits, "term", "left").fillna(0)

    def _matches(self, df: DataFrame, key: Column, text: Column) -> DataFrame:
        """Return one row per occurrence of a term in ``text``, keyed by the fingerprint of ``key``."""
        window, length = F.col("window"), F.col("length")
        # Match first on each term's anchor: its longest prefix whose length is a power of two. This needs only a
        # few lookups per position, regardless of how many distinct term lengths there are.
        anchor_length = F.pow(F.lit(2), F.length(F.bin(F.length("term"))) - 1).cast(
            "int"
        )
        anchors = self.terms.groupBy(F.left("term", anchor_length).alias("anchor")).agg(
            F.collect_set(F.length("term")).alias("lengths")
        )
        prefix_lengths = F.lit(
            [1 << bit for bit in range(self._longest_term.bit_length())]
        )

        def explode_substrings(
            windows: DataFrame, lengths: Column, output_column: str
        ) -> DataFrame:
            in_bounds = windows.withColumn("length", F.explode(lengths)).filter(
                length + 2 <= F.length(window)
            )
            return in_bounds.withColumn(output_column, F.substring(window, 2, length))

        anchor_matches = lookup_join(
            explode_substrings(self._windows(df, key, text), prefix_lengths, "anchor"),
            anchors,
            ["anchor"],
        )
        is_token = _is_separator(window, F.lit(1)) & _is_separator(window, length + 2)
        candidates = explode_substrings(
            anchor_matches, F.col("lengths"), "term"
        ).select("_key", "term", is_token.alias("is_token"))
        return lookup_join(candidates, self.terms, ["term"])

    def _windows(self, df: DataFrame, key: Column, text: Column) -> DataFrame:
        """Return a sliding window of ``text`` for each position where a term could start.

        Each window covers up to the length of the longest term, plus one character of context on each side.
        """
        term_lookahead = (
            ""
            if self._inline_terms is None
            else f"(?=.{build_terms_regex(self._inline_terms)})"
        )
        pattern = f"(?s){term_lookahead}(?=(.{{3,{self._longest_term + 2}}}))."
        padded = df.select(
            fingerprint(key).alias("_key"),
            F.concat(F.lit("-"), text, F.lit("-")).alias("text"),
        )
        return padded.select(
            "_key",
            F.explode(F.regexp_extract_all("text", F.lit(pattern))).alias("window"),
        )

    @cached_property
    def _inline_terms(self) -> list[str] | None:
        """All terms collected to the driver, or ``None`` if the blocklist exceeds the inline limits."""
        short_term = F.when(F.length("term") <= MAX_INLINE_LENGTH, F.col("term"))
        terms = [
            row[0]
            for row in _normalize_terms(self._lines)
            .select(short_term)
            .take(self._max_inline_terms + 1)
        ]
        return None if len(terms) > self._max_inline_terms or None in terms else terms

    @cached_property
    def _longest_term(self) -> int:
        if self._inline_terms is not None:
            return max(map(len, self._inline_terms), default=1)
        return self.terms.agg(F.max(F.length("term"))).first()[0]


def _normalize_terms(lines: DataFrame) -> DataFrame:
    return lines.select(F.lower(F.trim("line_text")).alias("term")).filter(
        F.col("term") != ""
    )


def _is_separator(text: Column, position: Column) -> Column:
    return F.substring(text, position, 1).isin(*_SEPARATORS)
