"""Filter and count feed scans, and validate their reported availability against availability checks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.functions.names import extract_tld, has_tld
from dropsift.functions.numbers import is_valid_rank
from dropsift.functions.times import hours, time_reversed
from dropsift.operators.availability import filter_answered_checks
from dropsift.operators.merge import get_latest_per_key
from dropsift.operators.skew import with_running_values
from dropsift.schemas import TARGET_TLDS
from dropsift.sources.scratch import materialize

RECENT_DAYS = 31


def filter_ranked(scans: DataFrame) -> DataFrame:
    """Return scans with a finite, positive rank."""
    return scans.filter(is_valid_rank(F.col("page_rank")))


def filter_available(scans: DataFrame) -> DataFrame:
    """Return scans that report the name as available."""
    return scans.filter("available")


def filter_tld(scans: DataFrame, tlds: Sequence[str] = TARGET_TLDS) -> DataFrame:
    """Return scans of names under one of the given TLDs."""
    return scans.filter(has_tld(F.col("name"), tlds))


def filter_recent(scans: DataFrame, as_of: date, days: int = RECENT_DAYS) -> DataFrame:
    """Return scans of names dropped in the ``days`` calendar days up to and including ``as_of``."""
    return scans.filter(_is_recent(as_of, days))


def filter_listing_facets(
    scans: DataFrame,
    as_of: date,
    days: int = RECENT_DAYS,
    tlds: Sequence[str] = TARGET_TLDS,
) -> DataFrame:
    """Return the deduplicated scans that pass all four listing filters."""
    return to_listing(
        filter_recent(
            filter_tld(filter_available(filter_ranked(scans)), tlds), as_of, days
        )
    )


def to_listing(scans: DataFrame) -> DataFrame:
    """Select the listing columns and deduplicate."""
    return scans.select("scan_id", "name", "page_rank", "dropped_on").distinct()


def facet_counts(scans: DataFrame, as_of: date, days: int = RECENT_DAYS) -> DataFrame:
    """Count names per facet combination using each name's latest scan. ``all`` marks a subtotal."""
    named_scans = scans.dropna(subset="name").select(
        "name", "scan_id", "available", "page_rank", "dropped_on"
    )
    facets = {
        "tld": extract_tld(F.col("name")),
        "availability": F.when(F.col("available"), "yes")
        .when(~F.col("available"), "no")
        .otherwise("unknown"),
        "ranked": F.when(is_valid_rank(F.col("page_rank")), "yes").otherwise("no"),
        "recent": F.when(_is_recent(as_of, days), "yes").otherwise("no"),
    }
    # Pre-aggregate so the cube's 16x expansion applies to only a few dozen rows.
    counts = (
        get_latest_per_key(named_scans, ["name"], ["scan_id"])
        .withColumns(facets)
        .groupBy(*facets)
        .count()
    )
    return counts.cube(*facets).agg(F.sum("count").alias("names")).fillna("all")


def feed_accuracy(scans: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute how often each feed's reported availability matches the latest preceding successful check."""
    claims = (
        scans.select("scan_id", "name", "scanned_at", "feed", "available")
        .dropna()
        .distinct()
    )
    matched = join_checks_asof(claims, filter_answered_checks(checks).distinct())
    reported = F.col("available")
    actual = F.col("check.available")
    compared_count = F.count(actual)
    agreed_count = F.count_if(reported == actual)
    return matched.groupBy("feed").agg(
        F.count("*").alias("claims"),
        compared_count.alias("compared"),
        agreed_count.alias("agreed"),
        F.count_if(reported & ~actual).alias("false_free"),
        F.try_divide(agreed_count, compared_count).alias("agreement"),
    )


def select_offers(scans: DataFrame) -> DataFrame:
    """Return offers, the scans that report a name as available."""
    return filter_available(scans).select("scan_id", "name", "scanned_at").dropna()


def confirm_offers(
    offers: DataFrame, successful_checks: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Derive each offer's ``outcome`` from the next check within ``within_hours``. Inputs must be deduplicated."""
    in_window = F.col("check.checked_at") <= F.col("scanned_at") + hours(within_hours)
    check = F.when(in_window, F.col("check"))
    outcome = (
        F.when(check["available"], "confirmed")
        .when(~check["available"], "refuted")
        .otherwise("unchecked")
    )
    return join_checks_asof(offers, successful_checks, after=True).select(
        "scan_id", "name", outcome.alias("outcome"), check["check_id"].alias("check_id")
    )


def join_checks_asof(
    scans: DataFrame, successful_checks: DataFrame, *, after: bool = False
) -> DataFrame:
    """Add the name's latest ``check`` at or before each scan or, with ``after``, the earliest at or after it.

    This as-of join unions scans and checks into one timeline per name to avoid a per-name Cartesian product.
    Both inputs must be deduplicated.
    """
    events = successful_checks.select(
        "name",
        F.col("checked_at").alias("scanned_at"),
        F.col("check_id").alias("_check_id"),
        F.col("available").alias("_answer"),
    )
    timeline = materialize(scans.unionByName(events, allowMissingColumns=True))
    time = F.col("scanned_at")
    check_id = F.col("_check_id")
    # Checks have a null scan_id, so they sort before scans with the same timestamp.
    order = (
        [time_reversed(time), "scan_id", F.bitwise_not(check_id)]
        if after
        else [time, "scan_id", check_id]
    )
    check = F.struct(
        check_id.alias("check_id"),
        time.alias("checked_at"),
        F.col("_answer").alias("available"),
    )
    previous = {"check": F.when(check_id.isNotNull(), check)}
    filled = with_running_values(timeline, ["name"], order, previous=previous)
    return filled.filter(check_id.isNull()).select(*scans.columns, "check")


def _is_recent(as_of: date, days: int) -> Column:
    return F.col("dropped_on").between(as_of - timedelta(days=days - 1), as_of)
