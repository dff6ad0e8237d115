"""Queries that screen stored names against the blocklist."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import segmentation
from dropsift.plans import upkeep
from dropsift.plans.namespaces import DEV
from dropsift.queries.common import (
    CONTAINS_TERM_SQL,
    SCREENED_TEXT_SQL,
    BLOCKLIST_TERMS_SQL,
    read_blocklist,
    create_scratch_store,
    with_string_id,
)
from dropsift.sources.inputs import read_table, table_path
from dropsift.sources.location import Location

_HITS = f"""(
    SELECT name, term, count(*) OVER (PARTITION BY name) AS terms,
           list_bool_or([contains('-' || text || '-', sides[1] || term || sides[2])
                         FOR sides IN ['--', '-.', '.-', '..']]) AS is_token
    FROM (SELECT name, {SCREENED_TEXT_SQL} AS text FROM dev_domains) JOIN {BLOCKLIST_TERMS_SQL} ON contains(text, term))"""

LOAD_BLOCKLIST_SQL = f"FROM {BLOCKLIST_TERMS_SQL}"


def load_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, deduplicated blocklist terms."""
    return read_blocklist(spark, data_dir).terms


FLAG_CENSORED_SQL = f"""
SELECT id::VARCHAR AS id, name, available, valid, page_rank, {CONTAINS_TERM_SQL} AS censored FROM dev_domains"""


def flag_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table with ``censored`` set from the blocklist."""
    store = upkeep.flag_censored(
        spark,
        create_scratch_store(spark, data_dir, DEV),
        table_path(data_dir, "blocklist_lines"),
    )
    return with_string_id(store.read(DEV.table))


FLAG_CENSORED_MODES_SQL = f"""
SELECT name, coalesce(bool_or(is_token), false) AS by_token, coalesce(max(length(term)) >= 4, false) AS by_long_term
FROM dev_domains LEFT JOIN {_HITS} USING (name) GROUP BY name"""


def flag_censored_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stored name by whole-token match, and by substring match on terms of at least four characters."""
    blocklist = read_blocklist(spark, data_dir)
    names_df = read_table(spark, data_dir, "dev_domains").select("name")
    return blocklist.flag(
        blocklist.flag(names_df, "by_token", mode="token"), "by_long_term", min_length=4
    )


BLOCKLIST_TERM_HITS_SQL = f"""
SELECT term, count(name) AS hits, count(*) FILTER (is_token) AS token_hits, count(*) FILTER (terms = 1) AS sole_hits
FROM {BLOCKLIST_TERMS_SQL} LEFT JOIN {_HITS} USING (term) GROUP BY term"""


def blocklist_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored names that match each blocklist term."""
    return read_blocklist(spark, data_dir).term_hits(
        read_table(spark, data_dir, "dev_domains")
    )


def segment_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each stored name into words, using ``word_counts`` if present, and screen each word."""
    has_dictionary = Location(spark, table_path(data_dir, "word_counts")).exists()
    dictionary_df = (
        read_table(spark, data_dir, "word_counts") if has_dictionary else None
    )
    domains_df = read_table(spark, data_dir, "dev_domains")
    return segmentation.segment_name_words(
        domains_df, read_blocklist(spark, data_dir), dictionary_df
    )
