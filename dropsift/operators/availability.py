"""Apply the availability check log to stored domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.functions.times import hours
from dropsift.operators.merge import get_latest_per_key
from dropsift.operators.skew import with_running_values
from dropsift.sources.scratch import materialize

# Checks are ordered by event time, regardless of arrival time.
CHECK_ORDER = ("checked_at", "check_id")


def filter_answered_checks(checks: DataFrame) -> DataFrame:
    """Return the name, ordering columns and result of successful checks. Resent checks are not deduplicated."""
    return checks.filter(F.isnotnull("available")).select(
        "name", *CHECK_ORDER, "available"
    )


def get_latest_verdicts(checks: DataFrame) -> DataFrame:
    """Return the latest successful check per name. The output is valid input, so it can be merged with new checks."""
    return get_latest_per_key(filter_answered_checks(checks), ["name"], CHECK_ORDER)


def apply_verdicts(domains: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Update ``valid`` for names with a verdict, and add the verdict's ``checked_at``."""
    joined = domains.join(
        verdicts.select("name", F.col("available").alias("_verdict"), "checked_at"),
        "name",
        "left",
    )
    return joined.withColumn("valid", F.coalesce("_verdict", "valid")).select(
        *domains.columns, "checked_at"
    )


def refresh_validity(domains: DataFrame, checks: DataFrame) -> DataFrame:
    """Update ``valid`` from each domain's latest successful check. Domains without one keep their flag."""
    return apply_verdicts(domains, get_latest_verdicts(checks)).drop("checked_at")


def drop_taken_domains(domains: DataFrame) -> DataFrame:
    """Drop domains known to be taken, keeping those where ``valid`` is true or null."""
    return domains.filter(F.col("valid") | F.isnull("valid"))


def filter_taken_domains(domains: DataFrame) -> DataFrame:
    """Return the domains that ``drop_taken_domains`` removes."""
    return domains.filter(~F.col("valid"))


def recheck_queue(
    domains: DataFrame, checks: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Return the domains due for a recheck, numbered by ``place`` in descending rank order.

    A domain is due unless it is taken or had a successful check within ``max_age_hours`` of the log's latest check.
    """
    as_of = checks.agg(F.max("checked_at")).scalar()
    last_checked = (
        filter_answered_checks(checks)
        .groupBy("name")
        .agg(F.max("checked_at").alias("last_checked"))
    )
    stale_domains = (
        drop_taken_domains(domains)
        .join(last_checked, "name", "left")
        .filter(
            F.isnull("last_checked")
            | (F.col("last_checked") + hours(max_age_hours) < as_of)
        )
        .select("name", "page_rank", "last_checked")
    )
    priority_order = [F.isnull("page_rank"), -F.col("page_rank"), "name"]
    ranked = with_running_values(
        materialize(stale_domains), [], priority_order, totals={"ahead": F.lit(1)}
    )
    return ranked.select(
        "name", (F.col("ahead") + 1).alias("place"), "page_rank", "last_checked"
    )
