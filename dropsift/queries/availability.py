"""Queries on the availability check log."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import history, sketches
from dropsift.plans import checker
from dropsift.plans.namespaces import DEV
from dropsift.queries.common import (
    ANSWERED_CHECKS_SQL,
    TLD_SQL,
    LATEST_VERDICTS_SQL,
    create_scratch_store,
)
from dropsift.sources.inputs import read_table, table_path

RECHECK_QUEUE_SQL = f"""
SELECT name, row_number() OVER (ORDER BY page_rank DESC NULLS LAST, name) AS place, page_rank,
       checked_at AS last_checked
FROM dev_domains LEFT JOIN {LATEST_VERDICTS_SQL} USING (name)
WHERE valid IS NOT false
  AND (checked_at IS NULL OR checked_at < (SELECT max(checked_at) FROM availability_checks) - INTERVAL 24 HOURS)"""


def recheck_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored domains due for an availability check, highest rank first."""
    store_path = create_scratch_store(spark, data_dir, DEV)
    checks_path = table_path(data_dir, "availability_checks")
    return checker.recheck_queue(spark, store_path, checks_path).read(checker.QUEUE)


AVAILABILITY_PERIODS_SQL = f"""
WITH marked AS (
    SELECT *, available IS DISTINCT FROM lag(available) OVER (PARTITION BY name ORDER BY checked_at, check_id) AS opens
    FROM {ANSWERED_CHECKS_SQL}),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY name ORDER BY checked_at, check_id))::BIGINT AS period_no FROM marked)
SELECT name, period_no, available, min(checked_at) AS valid_from,
       lead(min(checked_at)) OVER (PARTITION BY name ORDER BY period_no) AS valid_to, count(*) AS checks
FROM numbered GROUP BY name, period_no, available"""


def availability_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each name was available or taken."""
    return history.build_availability_periods(
        read_table(spark, data_dir, "availability_checks")
    )


DAILY_FREE_STOCK_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(checked_at)::DATE, max(checked_at)::DATE, INTERVAL 1 DAY))::DATE AS stock_date
    FROM {ANSWERED_CHECKS_SQL}),
states AS (
    SELECT stock_date, name, arg_max(available, (checked_at, check_id)) AS free
    FROM days JOIN {ANSWERED_CHECKS_SQL} ON checked_at::DATE <= stock_date GROUP BY ALL)
SELECT stock_date, count(*) FILTER (free) AS free_names, count(*) FILTER (NOT free) AS taken_names,
       count(*) FILTER (was_free AND NOT free) AS newly_taken
FROM (SELECT *, lag(free) OVER (PARTITION BY name ORDER BY stock_date) AS was_free FROM states) GROUP BY stock_date"""


def daily_free_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names known to be available or taken on each day."""
    return history.count_daily_availability(
        read_table(spark, data_dir, "availability_checks")
    )


TIME_TO_TAKEN_SQL = f"""
WITH starts AS (SELECT name, min(checked_at) AS free_at FROM availability_checks WHERE available GROUP BY name),
waits AS (
    SELECT name, date_diff('microsecond', free_at, min(checked_at) FILTER (NOT available AND checked_at > free_at))
                 / 3.6e9 AS hours
    FROM starts JOIN availability_checks USING (name) GROUP BY name, free_at)
SELECT {TLD_SQL} AS tld, floor(page_rank)::BIGINT AS rank_band, count(*) AS names, count(hours) AS taken,
       median(hours) AS median_hours
FROM dev_domains JOIN waits USING (name) GROUP BY ALL"""


def time_to_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute re-registration counts and median time to re-registration, by TLD and rank band."""
    domains_df = read_table(spark, data_dir, "dev_domains")
    checks_df = read_table(spark, data_dir, "availability_checks")
    return history.time_to_taken(domains_df, checks_df)


PROVIDER_OUTAGES_SQL = """
SELECT provider, min(checked_at) AS started_at, max(checked_at) AS ended_at, count(*) AS failures
FROM (SELECT *, count(available) OVER (PARTITION BY provider ORDER BY checked_at, check_id) AS run
      FROM (SELECT DISTINCT * FROM availability_checks))
WHERE available IS NULL GROUP BY provider, run HAVING failures >= 5"""


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a provider had five or more consecutive failed lookups."""
    return history.provider_outages(read_table(spark, data_dir, "availability_checks"))


def approx_frequent_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which names account for at least 0.1% of lookups."""
    return sketches.estimate_frequent_checks(
        read_table(spark, data_dir, "availability_checks")
    )
