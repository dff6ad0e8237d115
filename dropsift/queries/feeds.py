"""Queries on domain scans from feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import feeds, sketches
from dropsift.plans import summaries
from dropsift.plans.namespaces import DEV
from dropsift.queries.common import (
    ANSWERED_CHECKS_SQL,
    TLD_SQL,
    IS_RANKED_SQL,
    HAS_TARGET_TLD_SQL,
    create_scratch_store,
)
from dropsift.sources.inputs import read_table, table_path
from dropsift.sources.scratch import new_scratch_folder

AS_OF = date(2024, 3, 31)

_IS_RECENT = f"dropped_on BETWEEN DATE '{AS_OF}' - 30 AND DATE '{AS_OF}'"
_SCANS_WHERE = (
    "SELECT DISTINCT scan_id, name, page_rank, dropped_on FROM domain_scans WHERE"
)

FILTER_RANKED_SQL = f"{_SCANS_WHERE} {IS_RANKED_SQL}"


def filter_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans with a finite, positive rank."""
    return feeds.to_listing(
        feeds.filter_ranked(read_table(spark, data_dir, "domain_scans"))
    )


FILTER_AVAILABLE_SQL = f"{_SCANS_WHERE} available"


def filter_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans that report the domain as available."""
    return feeds.to_listing(
        feeds.filter_available(read_table(spark, data_dir, "domain_scans"))
    )


FILTER_TLD_SQL = f"{_SCANS_WHERE} {HAS_TARGET_TLD_SQL}"


def filter_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans of domains with a target TLD."""
    return feeds.to_listing(
        feeds.filter_tld(read_table(spark, data_dir, "domain_scans"))
    )


FILTER_RECENT_SQL = f"{_SCANS_WHERE} {_IS_RECENT}"


def filter_recent(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the scans of domains dropped in the last 31 days."""
    return feeds.to_listing(
        feeds.filter_recent(read_table(spark, data_dir, "domain_scans"), as_of)
    )


FILTER_LISTING_FACETS_SQL = f"{_SCANS_WHERE} {IS_RANKED_SQL} AND available AND {HAS_TARGET_TLD_SQL} AND {_IS_RECENT}"


def filter_listing_facets(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the scans of ranked, available domains with a target TLD that were dropped in the last 31 days."""
    return feeds.filter_listing_facets(
        read_table(spark, data_dir, "domain_scans"), as_of
    )


FACET_COUNTS_SQL = f"""
WITH facets AS (
    SELECT {TLD_SQL} AS tld, CASE available WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS availability,
           CASE WHEN {IS_RANKED_SQL} THEN 'yes' ELSE 'no' END AS ranked,
           CASE WHEN {_IS_RECENT} THEN 'yes' ELSE 'no' END AS recent
    FROM domain_scans WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY scan_id DESC) = 1)
SELECT coalesce(COLUMNS(* EXCLUDE (names)), 'all'), names
FROM (SELECT *, count(*) AS names FROM facets GROUP BY CUBE (tld, availability, ranked, recent)) WHERE names > 0"""


def facet_counts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the scanned names for each combination of listing facets, with subtotals."""
    return feeds.facet_counts(read_table(spark, data_dir, "domain_scans"), as_of)


FEED_ACCURACY_SQL = f"""
WITH claims AS (SELECT DISTINCT * FROM domain_scans WHERE name IS NOT NULL AND available IS NOT NULL),
compared_claims AS (
    SELECT feed, claims.available AS claimed, checks.available AS found
    FROM claims LEFT JOIN {ANSWERED_CHECKS_SQL} checks ON checks.name = claims.name AND checked_at <= scanned_at
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY checked_at DESC, check_id DESC) = 1)
SELECT feed, count(*) AS claims, count(found) AS compared, count(*) FILTER (claimed = found) AS agreed,
       count(*) FILTER (claimed AND NOT found) AS false_free, agreed / nullif(compared, 0) AS agreement
FROM compared_claims GROUP BY feed"""


def feed_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each feed's reported availability matches the latest check as of the scan time."""
    scans_df = read_table(spark, data_dir, "domain_scans")
    checks_df = read_table(spark, data_dir, "availability_checks")
    return feeds.feed_accuracy(scans_df, checks_df)


def approx_rolling_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct name count per day and over a rolling 31-day window."""
    return sketches.estimate_rolling_distinct_names(
        read_table(spark, data_dir, "domain_scans")
    )


def approx_known_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scanned name may already be stored, using only a saved Bloom filter."""
    bloom_filter_path = new_scratch_folder(spark, "summary").path
    summaries.summarise_names(
        spark, create_scratch_store(spark, data_dir, DEV), bloom_filter_path
    )
    return summaries.probe_names(
        spark, bloom_filter_path, table_path(data_dir, "domain_scans")
    )
