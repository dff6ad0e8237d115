"""Data quality reports on constraint violations and inconsistent rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.functions.names import canonical_name
from dropsift.operators.records import (
    name_rejection_reason,
    get_rejected_records,
    refused_scans,
    require_no_violations,
    to_prod,
)
from dropsift.operators.skew import lookup_join
from dropsift.schemas import LANGUAGES, TARGET_TLDS

ALLOWED_VALUES = {"domain_language": LANGUAGES, "tld": TARGET_TLDS}


def check_records(scans: DataFrame, strict: bool = False) -> DataFrame:
    """Return the scans that fail validation, with the reason. If ``strict``, raise if there are any."""
    rejected = refused_scans(scans)
    if strict:
        require_no_violations(rejected, "scans that cannot be stored")
    return rejected


def check_edits(edits: DataFrame, strict: bool = False) -> DataFrame:
    """Return the edits that fail validation, with the reason. If ``strict``, raise if there are any."""
    rejected = get_rejected_records(edits, "edit_id", "name")
    if strict:
        require_no_violations(rejected, "edits that cannot be stored")
    return rejected


def check_enums(details: DataFrame, strict: bool = False) -> DataFrame:
    """Return the non-null languages and TLDs outside ``ALLOWED_VALUES``. If ``strict``, raise if there are any."""
    candidates = F.array(
        *(
            F.struct(
                F.lit(column).alias("column_name"),
                F.when(~F.col(column).isin(*allowed), F.col(column)).alias("bad_value"),
            )
            for column, allowed in ALLOWED_VALUES.items()
        )
    )
    invalid_values = details.select("detail_id", "name", F.inline(candidates)).dropna(
        subset="bad_value"
    )
    violations = invalid_values.select(
        "detail_id", "column_name", "name", "bad_value"
    ).distinct()
    if strict:
        require_no_violations(violations, "values outside their lists")
    return violations


def check_keys(records: DataFrame, record_id_column: str) -> DataFrame:
    """Report duplicate ids and names, and the count of records with a null id.

    Rows with the same value in ``record_id_column`` count as one record. ``distinct_others`` is the number of
    distinct names per id, or distinct ids per name.
    """
    deduplicated = (
        records.select(record_id_column, "id", "name")
        .distinct()
        .withColumn("id", F.col("id").cast("string"))
    )
    keys = F.array(
        *(
            F.struct(
                F.lit(key).alias("key_column"),
                F.col(key).alias("key_value"),
                F.col(other).alias("other"),
            )
            for key, other in (("id", "name"), ("name", "id"))
        )
    )
    key_values = deduplicated.select(F.inline(keys)).filter(
        (F.col("key_column") == "id") | F.isnotnull("key_value")
    )
    counts = key_values.groupBy("key_column", "key_value").agg(
        F.count("*").alias("records"),
        F.count_distinct("other").alias("distinct_others"),
    )
    return counts.filter((F.col("records") > 1) | F.isnull("key_value"))


def dev_violations(domains: DataFrame) -> DataFrame:
    """Return each dev row once per ``rule`` it violates.

    Ids and names must be unique and non-null, and names must not contain spaces.
    """
    return _report_violations(
        domains,
        ("id", "name"),
        name_rejection_reason(F.col("name")),
        F.when(F.isnull("id"), "null_id"),
    )


def prod_violations(domains: DataFrame) -> DataFrame:
    """Return the production rows with a null or duplicate name, along with the violated ``rule``."""
    return _report_violations(domains, ("name",), F.when(F.isnull("name"), "null_name"))


def _report_violations(
    df: DataFrame, unique_keys: tuple[str, ...], *rules: Column
) -> DataFrame:
    violations = df.withColumn("rule", F.explode(F.array(*rules))).dropna(subset="rule")
    for key in unique_keys:
        duplicates = (
            df.dropna(subset=key).groupBy(key).count().filter("count > 1").select(key)
        )
        violations = violations.unionByName(
            lookup_join(df, duplicates, [key]).withColumn(
                "rule", F.lit(f"repeated_{key}")
            )
        )
    return violations


def reconcile(dev: DataFrame, prod: DataFrame) -> DataFrame:
    """Return the names that exist in only one table or differ between the two, flagging the differing columns."""
    diff_flags = {
        "id": "id_differs",
        "valid": "valid_differs",
        "page_rank": "rank_differs",
    }
    sides = [
        table.select("name", F.struct(*diff_flags).alias(side))
        for side, table in (("dev", to_prod(dev)), ("prod", prod))
    ]
    mismatches = (
        sides[0].join(sides[1], "name", "full").filter(~F.equal_null("dev", "prod"))
    )
    status = (
        F.when(F.isnull("prod"), "dev_only")
        .when(F.isnull("dev"), "prod_only")
        .otherwise("changed")
    )
    return mismatches.select(
        "name",
        status.alias("status"),
        *(
            F.when(
                status == "changed", ~F.equal_null(f"dev.{column}", f"prod.{column}")
            ).alias(flag)
            for column, flag in diff_flags.items()
        ),
    )


def find_name_variants(domains: DataFrame) -> DataFrame:
    """Return the stored names that share a canonical form, with the number of variants of that form."""
    names = domains.select("name", canonical_name("name").alias("canonical"))
    variant_counts = (
        names.groupBy("canonical")
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
    )
    return lookup_join(names, variant_counts, ["canonical"])
