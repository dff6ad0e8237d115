"""Build the shortlist of domains worth buying, and reports on it."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsift.functions.names import extract_tld, has_tld, normalize_for_blocklist
from dropsift.operators.availability import refresh_validity
from dropsift.operators.details import get_latest_details
from dropsift.operators.screening import Blocklist
from dropsift.schemas import TARGET_TLDS

BUYER_DETAILS = (
    "domain_status",
    "domain_language",
    "whois_birth",
    "backlink_count",
    "traffic_rank",
)

_SPLIT_GROUPS = 1024


def shortlist_rules() -> dict[str, Column]:
    """Return the predicates a dev row must satisfy, in reporting order. A predicate is null if undecided."""
    return {
        "valid": F.col("valid"),
        "ranked": F.col("page_rank") > 0,
        "ending": has_tld(F.col("name")),
        "uncensored": ~F.col("censored"),
    }


def is_shortlisted() -> Column:
    """Return whether a dev row passes all rules, or null if none fails but some are null."""
    return reduce(operator.and_, shortlist_rules().values())


def valid_domains(domains: DataFrame) -> DataFrame:
    """Return the name and rank of each available, ranked, uncensored domain with a target TLD."""
    return domains.filter(is_shortlisted()).select("name", "page_rank")


def with_current_flags(
    domains: DataFrame, checks: DataFrame, blocklist: Blocklist
) -> DataFrame:
    """Recompute ``valid`` from the latest checks and ``censored`` from the blocklist."""
    return blocklist.flag(refresh_validity(domains, checks))


def approved_domains(
    domains: DataFrame, checks: DataFrame, blocklist: Blocklist
) -> DataFrame:
    """Return the shortlist based on the latest checks and the given blocklist."""
    # Screening only valid names also stops Spark from pushing the expensive predicate down to every check row.
    text = F.when(F.col("valid"), normalize_for_blocklist("name"))
    return valid_domains(blocklist.flag(refresh_validity(domains, checks), text=text))


def shortlist_changes(
    domains: DataFrame, checks: DataFrame, blocklist: Blocklist
) -> DataFrame:
    """Return the names that recomputed flags add to or remove from the shortlist, and which flags changed."""
    shortlisted = is_shortlisted().eqNullSafe(True)
    rules = shortlist_rules()
    candidates = domains.filter(rules["ranked"] & rules["ending"]).withColumns(
        {
            "was_listed": shortlisted,
            "was_valid": F.col("valid"),
            "was_censored": F.col("censored"),
        }
    )
    return (
        with_current_flags(candidates, checks, blocklist)
        .filter(shortlisted != F.col("was_listed"))
        .select(
            "name",
            F.when(F.col("was_listed"), "removed").otherwise("added").alias("change"),
            (~F.equal_null("valid", "was_valid")).alias("valid_changed"),
            (~F.equal_null("censored", "was_censored")).alias("censored_changed"),
        )
    )


def audit_stored_flags(
    domains: DataFrame, checks: DataFrame, blocklist: Blocklist
) -> DataFrame:
    """Count names by stored and current value for the ``valid`` and ``censored`` flags."""
    flags = ("valid", "censored")
    current = with_current_flags(
        domains.withColumn("stored", F.struct(*flags)), checks, blocklist
    )
    pairs = (
        F.struct(
            F.lit(flag).alias("flag"),
            F.col("stored")[flag].alias("stored"),
            F.col(flag).alias("current"),
        )
        for flag in flags
    )
    flag_values = current.select(F.inline(F.array(*pairs)))
    return flag_values.groupBy("flag", "stored", "current").agg(
        F.count("*").alias("names")
    )


def compute_shortlist_funnel(domains: DataFrame) -> DataFrame:
    """Count the entered, passed, undecided and failed rows for each rule in a single scan."""
    steps, passed_previous = [], F.lit(True)
    for step, (name, rule) in enumerate(shortlist_rules().items(), start=1):
        outcomes = {
            "entered": F.lit(True),
            "passed": rule,
            "undecided": rule.isNull(),
            "failed": ~rule,
        }
        steps.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(name).alias("rule_name"),
                *(
                    F.count_if(passed_previous & outcome).alias(column)
                    for column, outcome in outcomes.items()
                ),
            )
        )
        passed_previous &= rule
    return domains.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def get_top_domains_per_tld(domains: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` shortlisted domains per target TLD by page rank, breaking ties by name.

    A partial top-N is computed per group of input splits first, so no single task sorts an entire TLD.
    """

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("page_rank"), "name")
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= top_n)

    shortlisted = valid_domains(domains).withColumns(
        {
            "tld": extract_tld(F.col("name")),
            "splits": F.spark_partition_id() % _SPLIT_GROUPS,
        }
    )
    return select_top_n(select_top_n(shortlisted, "tld", "splits"), "tld").select(
        "tld", "place", "name", "page_rank"
    )


def enrich_shortlist(domains: DataFrame, details: DataFrame) -> DataFrame:
    """Return the shortlist with each name's length and its latest registration and traffic details."""
    shortlisted = valid_domains(domains).withColumn("name_length", F.length("name"))
    return shortlisted.join(
        get_latest_details(details, "updated_at", *BUYER_DETAILS), "name", "left"
    )


def get_tld_siblings(domains: DataFrame) -> DataFrame:
    """Return each stem's state under each target TLD: free, taken, unknown or absent."""
    name, valid = F.col("name"), F.col("valid")
    stem = F.left(name, F.length(name) - F.length(extract_tld(name)))
    states = []
    for tld in TARGET_TLDS:
        is_free = F.max(F.when(name.endswith(tld), valid))
        state = (
            F.when(is_free, "free")
            .when(~is_free, "taken")
            .when(F.bool_or(name.endswith(tld)), "unknown")
        )
        states.append(state.otherwise("absent").alias(f"{tld[1:]}_state"))
    return (
        domains.filter(has_tld(name))
        .groupBy(stem.alias("stem"))
        .agg(
            *states,
            F.count_if(valid).cast("int").alias("free_count"),
            F.max(F.when(valid, F.col("page_rank"))).alias("best_rank"),
        )
    )
