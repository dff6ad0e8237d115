"""Historical analysis of the availability check log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsift.functions.names import extract_tld
from dropsift.functions.times import hour_start, hours, hours_between
from dropsift.operators.availability import CHECK_ORDER, filter_answered_checks
from dropsift.operators.merge import get_latest_per_key
from dropsift.operators.quantiles import compute_medians
from dropsift.operators.skew import lookup_join, with_running_values
from dropsift.sources.scratch import materialize


def build_availability_periods(checks: DataFrame) -> DataFrame:
    """Collapse each name's consecutive equal results into periods numbered from 1, each ending when the next starts."""
    deduped = materialize(filter_answered_checks(checks).distinct())
    numbered = with_running_values(
        deduped,
        ["name"],
        CHECK_ORDER,
        totals={"position": F.lit(1)},
        previous={"was_available": F.col("available")},
    )
    starts = numbered.filter(~F.equal_null("available", "was_available")).select(
        "name", "position", "available", "checked_at"
    )
    ends = deduped.groupBy("name").agg(F.count("*").alias("position"))

    # A period spans two consecutive boundaries, so every boundary except the first closes a period.
    boundaries = with_running_values(
        materialize(starts.unionByName(ends, allowMissingColumns=True)),
        ["name"],
        ["position"],
        totals={"period_no": F.lit(1)},
        previous={"start": F.struct("position", "available", "checked_at")},
    )
    return boundaries.filter(F.col("period_no") > 0).select(
        "name",
        "period_no",
        "start.available",
        F.col("start.checked_at").alias("valid_from"),
        F.col("checked_at").alias("valid_to"),
        (F.col("position") - F.col("start.position")).alias("checks"),
    )


def detect_status_change(previous_check: Column) -> Column:
    """Return a struct of ``change`` and ``previous_at`` if availability differs from ``previous_check``, else null."""
    change = F.when(F.col("available"), "freed").otherwise("taken")
    return F.when(
        previous_check["available"] != F.col("available"),
        F.struct(
            change.alias("change"), previous_check["checked_at"].alias("previous_at")
        ),
    )


def count_daily_availability(checks: DataFrame) -> DataFrame:
    """Count the names known to be available, taken and newly taken on each day in the log's date range."""
    dated = filter_answered_checks(checks).withColumn("day", F.to_date("checked_at"))
    # From here on each name has at most one row per day, so the number of days bounds both windows.
    end_of_day = get_latest_per_key(dated, ["name", "day"], CHECK_ORDER)
    states = end_of_day.withColumn(
        "was_free", F.lag("available").over(Window.partitionBy("name").orderBy("day"))
    )
    is_free = F.col("available")
    was_free = F.col("was_free")
    daily_deltas = states.groupBy("day").agg(
        (F.count_if(is_free) - F.count_if(was_free)).alias("free_names"),
        (F.count_if(~is_free) - F.count_if(~was_free)).alias("taken_names"),
        F.count_if(was_free & ~is_free).alias("newly_taken"),
    )
    day_window = Window.orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "free_names": F.sum("free_names").over(day_window),
            "taken_names": F.sum("taken_names").over(day_window),
            "until": F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day"),
        }
    )
    daily_totals = running_totals.withColumn(
        "stock_date", F.explode(F.sequence("day", "until"))
    )
    newly_taken = F.when(
        F.col("stock_date") == F.col("day"), F.col("newly_taken")
    ).otherwise(0)
    return daily_totals.select(
        "stock_date", "free_names", "taken_names", newly_taken.alias("newly_taken")
    )


def time_to_taken(domains: DataFrame, checks: DataFrame) -> DataFrame:
    """Count stored names seen available and those later taken, with median hours until taken, by TLD and rank band."""
    group_keys = ["tld", "rank_band"]
    first_free = (
        checks.filter("available")
        .groupBy("name")
        .agg(F.min("checked_at").alias("free_at"))
    )
    cohort = materialize(
        domains.join(first_free, "name").select(
            "name",
            "free_at",
            extract_tld(F.col("name")).alias("tld"),
            F.floor("page_rank").cast("bigint").alias("rank_band"),
        )
    )
    durations = (
        lookup_join(
            checks.filter(~F.col("available")).select("name", "checked_at"),
            cohort,
            ["name"],
        )
        .filter(F.col("checked_at") > F.col("free_at"))
        .groupBy("name", "free_at", *group_keys)
        .agg(hours_between(F.col("free_at"), F.min("checked_at")).alias("hours"))
    )
    taken_stats = compute_medians(durations, group_keys, "hours").toDF(
        *group_keys, "taken", "median_hours"
    )
    name_counts = cohort.groupBy(*group_keys).agg(F.count("*").alias("names"))
    return lookup_join(name_counts, taken_stats, group_keys, "left").fillna(0, "taken")


def provider_outages(checks: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find periods in which a provider had at least ``min_failures`` consecutive failed checks.

    Names checked only during these periods have stale flags and should be rechecked.
    """
    deduped = checks.select(
        "provider", *CHECK_ORDER, F.isnull("available").alias("failed")
    ).distinct()
    succeeded = (~F.col("failed")).cast("int")
    with_run_ids = with_running_values(
        deduped,
        ["provider"],
        CHECK_ORDER,
        totals={"run": succeeded},
        row_estimate=checks.count(),
    )
    failure_runs = (
        with_run_ids.filter("failed")
        .groupBy("provider", "run")
        .agg(
            F.min("checked_at").alias("started_at"),
            F.max("checked_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
    )
    return failure_runs.filter(F.col("failures") >= min_failures).drop("run")


def aggregate_hourly_checks(checks: DataFrame) -> DataFrame:
    """Aggregate already deduplicated checks by provider and clock hour. The metrics are additive across batches."""
    return checks.groupBy(
        hour_start(F.col("checked_at")).alias("hour_start"), "provider"
    ).agg(
        F.count("*").alias("checks"),
        F.count_if(F.isnull("available")).alias("failed"),
        F.count_if(F.col("received_at") > F.col("checked_at") + hours(1)).alias(
            "delayed"
        ),
        F.count("latency_ms").alias("timed"),
        F.sum("latency_ms").alias("total_latency_ms"),
    )
