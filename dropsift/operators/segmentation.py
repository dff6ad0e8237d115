"""Segment names into words, so that a short blocklist term inside a harmless word does not censor the name.

The vocabulary stays a DataFrame, so it can be any size. Each distinct label is joined to it on its substrings, and
the segmentation UDF receives only the candidate words for that label.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.functions.names import fingerprint, normalize_for_blocklist
from dropsift.functions.words import split_words
from dropsift.operators.planning import repartition_small_scan, with_columns_no_inline
from dropsift.operators.screening import Blocklist
from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize


def learn_vocabulary(
    domains: DataFrame, blocklist: Blocklist, dictionary: DataFrame | None = None
) -> DataFrame:
    """Return each ``word`` and its ``count``, tokenizing names and blocklist terms on hyphens and dots.

    A name without a hyphen has no explicit word boundaries, so its first label is skipped. A ``dictionary`` adds
    the positive ``occurrences`` of each ``word``, trimmed and lowercased. Single-character tokens are dropped.
    """
    text = normalize_for_blocklist("name")
    delimited_text = F.when(text.contains("-"), text).otherwise(
        F.regexp_replace(text, r"\A[^.]*", "")
    )
    name_words = domains.select(
        F.explode(F.array_distinct(F.split(delimited_text, r"[-.0-9]+"))).alias("word")
    )
    term_words = blocklist.terms.select(F.explode(F.split("term", r"[-.]")))
    entries = name_words.union(term_words).withColumn("count", F.lit(1))
    if dictionary is not None:
        entries = entries.union(
            dictionary.select(F.lower(F.trim("word")), "occurrences").filter(
                "occurrences > 0"
            )
        )
    return (
        entries.filter(F.length("word") > 1)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def segment_name_words(
    domains: DataFrame,
    blocklist: Blocklist,
    dictionary: DataFrame | None = None,
    min_substring_length: int = 4,
) -> DataFrame:
    """Return each name's ``words``, a substring match flag and a word-aware ``censored`` flag.

    Terms of at least ``min_substring_length`` characters rarely occur by chance, so they match as substrings.
    Shorter terms match only whole words.
    """
    # Explode each name into labels and separators, segment the labels, then reassemble them in order.
    parts = F.posexplode_outer(
        F.regexp_extract_all(normalize_for_blocklist("name"), F.lit("[^-.]+|[-.]"), 0)
    )
    labels = (
        with_columns_no_inline(
            domains.select("name"), name_key=fingerprint(F.col("name"))
        )
        .select("*", parts.alias("place", "label"))
        .withColumn("name", F.when(F.zeroifnull("place") == 0, F.col("name")))
    )
    segmented = split_labels(
        labels.select("label").dropna(),
        learn_vocabulary(domains, blocklist, dictionary),
    )
    ordered_words = F.sort_array(F.collect_set(F.struct("place", "words")))["words"]
    names = lookup_join(labels, segmented, ["label"], "left").groupBy("name_key")
    names = materialize(
        names.agg(
            F.max("name").alias("name"), F.array_join(ordered_words, "").alias("words")
        )
    )

    names = blocklist.flag(names, "by_substring")
    names = blocklist.flag(names, "by_long_term", min_length=min_substring_length)
    names = blocklist.flag(names, "by_word", mode="token", text=F.col("words"))
    return names.select(
        "name",
        F.trim(F.regexp_replace("words", r"[-.]+", " ")).alias("words"),
        "by_substring",
        (F.col("by_long_term") | (F.col("by_word") & F.col("by_substring"))).alias(
            "censored"
        ),
    )


def split_labels(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each distinct ``label`` with its most likely segmentation as hyphen-separated ``words``."""
    labels = materialize(
        labels.distinct().withColumn("key", fingerprint(F.col("label")))
    )
    candidates = _find_candidate_words(labels, materialize(vocabulary)).groupBy("key")
    candidates = candidates.agg(F.collect_set(F.struct("word", "cost")).alias("known"))

    @F.arrow_udf("string")
    def segment_batch(texts: pa.Array, words: pa.Array, costs: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), words.to_pylist(), costs.to_pylist())
        splits = (
            split_words(text, dict(zip(vocab or (), word_costs or ())))
            for text, vocab, word_costs in rows
        )
        return pa.array(["-".join(split) for split in splits], pa.string())

    words = segment_batch("label", "known.word", "known.cost")
    return labels.join(candidates, "key", "left").select("label", words.alias("words"))


def _find_candidate_words(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``word`` and ``cost`` (negative log frequency) of each label substring found in the vocabulary.

    Substrings are generated for every byte length in the vocabulary and joined to the words by hash. Hash collisions
    are harmless because the segmenter looks up the word itself.
    """
    size = F.octet_length("word")
    sizes = vocabulary.agg(F.collect_set(size)).scalar()
    total = vocabulary.agg(F.sum("count")).scalar()
    words = vocabulary.select(
        F.xxhash64("word").alias("piece"),
        "word",
        F.log(total / F.col("count")).alias("cost"),
    )
    substrings = (
        with_columns_no_inline(
            repartition_small_scan(labels), data=F.col("label").cast("binary")
        )
        .withColumn("sizes", sizes)
        .withColumn("size", F.explode("sizes"))
        .filter(F.col("size") <= F.length("data"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("data") - F.col("size") + 1)),
        )
        .select("key", F.xxhash64(F.substring("data", "start", "size")).alias("piece"))
    )
    return substrings.join(words, "piece")
