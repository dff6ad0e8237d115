"""Queries that run the streaming jobs over the input table files and return the final results."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.plans.namespaces import DEV
from dropsift.queries.common import (
    ANSWERED_CHECKS_SQL,
    DEV_COLUMNS_SQL,
    REFRESHED_DOMAINS_SQL,
    build_latest_scans_sql,
    create_scratch_store,
    build_upsert_sql,
    with_string_id,
)
from dropsift.queries.crawls import FROM_USABLE_PAGES
from dropsift.sources.inputs import table_path
from dropsift.streaming import checks, flips, loads

DAILY_REFRESH_SQL = f"SELECT {DEV_COLUMNS_SQL}, checked_at FROM {REFRESHED_DOMAINS_SQL} WHERE valid IS NOT false"


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all availability checks and return the stored domains not known to be taken."""
    store = checks.daily_refresh(
        spark,
        create_scratch_store(spark, data_dir, DEV),
        table_path(data_dir, "availability_checks"),
    )
    return with_string_id(store.read(checks.TRIMMED_TABLE))


STREAM_INGEST_LISTINGS_SQL = (
    f"FROM {build_upsert_sql('dev_domains', FROM_USABLE_PAGES)}"
)


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of listing pages and return the final dev table."""
    store = create_scratch_store(spark, data_dir, DEV)
    pages_path = table_path(data_dir, "listing_pages")
    return with_string_id(
        loads.stream_ingest_listings(spark, store, pages_path).read(DEV.table)
    )


STREAM_UPSERT_SCANS_SQL = (
    f"FROM {build_upsert_sql('dev_domains', build_latest_scans_sql())}"
)


def stream_upsert_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of scans and return the final dev table with each row's source scan ID."""
    store = loads.stream_upsert_scans(
        spark,
        create_scratch_store(spark, data_dir, DEV),
        table_path(data_dir, "domain_scans"),
    )
    return with_string_id(loads.read_domains_with_scan_ids(store))


def stream_candidate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per new, ranked, non-blocklisted domain, with one of the scans that reported it."""
    scans_path = table_path(data_dir, "domain_scans")
    blocklist_path = table_path(data_dir, "blocklist_lines")
    return loads.stream_candidate_alerts(
        spark, create_scratch_store(spark, data_dir, DEV), scans_path, blocklist_path
    ).read(loads.ALERTS_TABLE)


STREAM_CHECK_HEALTH_SQL = """
SELECT date_trunc('hour', checked_at) AS hour_start, provider, count(*) AS checks,
       count(*) - count(available) AS failed,
       count(*) FILTER (received_at > checked_at + INTERVAL 1 HOUR) AS delayed, avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM availability_checks) GROUP BY ALL"""


def stream_check_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, failed and delayed checks, and the mean latency, per provider."""
    store = checks.stream_check_health(
        spark,
        create_scratch_store(spark, data_dir),
        table_path(data_dir, "availability_checks"),
    )
    return store.read(checks.HEALTH_TABLE).drop("timed", "total_latency_ms")


STREAM_AVAILABILITY_FLIPS_SQL = f"""
SELECT check_id, name, checked_at, CASE WHEN available THEN 'freed' ELSE 'taken' END AS change,
       lag(checked_at) OVER in_order AS previous_at
FROM {ANSWERED_CHECKS_SQL}
WINDOW in_order AS (PARTITION BY name ORDER BY checked_at, check_id)
QUALIFY available <> lag(available) OVER in_order"""


def stream_availability_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks at which a domain's availability changed."""
    store = create_scratch_store(spark, data_dir)
    checks_path = table_path(data_dir, "availability_checks")
    return flips.read_current_flips(
        flips.stream_availability_flips(spark, store, checks_path)
    )


STREAM_CONFIRM_SCANS_SQL = f"""
SELECT scan_id, offers.name,
       CASE checks.available WHEN true THEN 'confirmed' WHEN false THEN 'refuted' ELSE 'unchecked' END AS outcome,
       check_id
FROM (FROM domain_scans WHERE available AND name IS NOT NULL) offers
LEFT JOIN {ANSWERED_CHECKS_SQL} checks
  ON checks.name = offers.name AND checked_at BETWEEN scanned_at AND scanned_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY checked_at, check_id) = 1"""


def stream_confirm_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each scan that reports an available domain against the first successful check within 24 hours."""
    scans_path = table_path(data_dir, "domain_scans")
    checks_path = table_path(data_dir, "availability_checks")
    return checks.read_current_outcomes(
        checks.stream_confirm_scans(
            spark, create_scratch_store(spark, data_dir), scans_path, checks_path
        )
    )
