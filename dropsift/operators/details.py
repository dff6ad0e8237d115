"""Registration and traffic details of domains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsift.operators.graph import with_connected_components
from dropsift.operators.merge import get_latest_per_key
from dropsift.operators.quality import ALLOWED_VALUES
from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize

_SNAPSHOT_ORDER = ("updated_at", "detail_id")
_NUMERIC_COLUMNS = ("whois_birth", "archive_years", "backlink_count", "traffic_rank")
_OWNER_COLUMNS = ("whois_country", "whois_org", "whois_email", "whois_phone")


def get_latest_details(details: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each name's latest snapshot. Nulls are not filled from older snapshots."""
    required_columns = dict.fromkeys(["name", *_SNAPSHOT_ORDER, *columns])
    return get_latest_per_key(
        details.select(*required_columns), ["name"], _SNAPSHOT_ORDER
    ).select("name", *columns)


def enrich_domains(
    domains: DataFrame, details: DataFrame, scans: DataFrame
) -> DataFrame:
    """Enrich each dev row with its name length, first scan time, latest drop date and ``get_last_known_details``."""
    dates = scans.groupBy("name").agg(
        F.min("scanned_at").alias("created_at"), F.max("dropped_on").alias("dropped_on")
    )
    enriched = domains.withColumn("name_length", F.length("name"))
    enriched = enriched.join(dates, "name", "left").join(
        get_last_known_details(details), "name", "left"
    )
    return enriched.select(*dict.fromkeys([*domains.columns, *enriched.columns]))


def get_last_known_details(details: DataFrame) -> DataFrame:
    """Return each name's latest status, its reason and start time, and the last valid value of the other fields.

    Nulls, negative numbers, and TLDs or languages outside ``ALLOWED_VALUES`` are invalid.
    """
    sort_key = F.struct(*_SNAPSHOT_ORDER)
    has_status = F.isnotnull("domain_status")

    def last_valid(column: str, is_valid: Column) -> Column:
        return F.max_by(column, F.when(is_valid, sort_key)).alias(column)

    # The current status run starts after the last snapshot of the second most recent distinct status.
    last_seen = (
        details.filter(has_status)
        .groupBy("name", "domain_status")
        .agg(F.max(sort_key).alias("changed_after"))
    )
    recency = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("changed_after"))
    )
    changes = (
        last_seen.withColumn("recency", recency)
        .filter("recency = 2")
        .select("name", "changed_after")
    )
    in_current_run = has_status & (
        F.isnull("changed_after") | (sort_key > F.col("changed_after"))
    )
    return (
        lookup_join(details, changes, ["name"], "left")
        .groupBy("name")
        .agg(
            last_valid("domain_status", has_status),
            last_valid("status_reason", has_status),
            F.min(F.when(in_current_run, F.col("updated_at"))).alias(
                "status_updated_at"
            ),
            F.max("updated_at").alias("updated_at"),
            *(
                last_valid(column, F.col(column).isin(*ALLOWED_VALUES[column]))
                for column in ("tld", "domain_language")
            ),
            *(last_valid(column, F.col(column) >= 0) for column in _NUMERIC_COLUMNS),
            *(last_valid(column, F.isnotnull(column)) for column in _OWNER_COLUMNS),
        )
    )


def cluster_by_owner(details: DataFrame) -> DataFrame:
    """Cluster names whose latest owners are transitively linked by a shared email address or phone number.

    Edges connect contacts rather than names, so even a contact shared by a third of all names is a single node.
    """
    contacts = materialize(
        get_latest_details(details, "whois_email", "whois_phone").select(
            "name",
            _contact_node_key("mailto:", F.lower(F.trim("whois_email"))).alias(
                "address"
            ),
            _contact_node_key(
                "tel:", F.regexp_replace("whois_phone", "[^0-9]", "")
            ).alias("phone"),
        )
    )
    members = contacts.select(
        "name", F.coalesce("address", "phone", _name_node_key("name")).alias("node")
    )
    members = with_connected_components(
        members, contacts.select("address", "phone").dropna()
    )
    clusters = members.groupBy("component").agg(
        F.min("name").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).select(
        "name", "cluster_name", "cluster_size"
    )


def _contact_node_key(prefix: str, value: Column) -> Column:
    return F.when(value != "", F.concat(F.lit(prefix), value))


def _name_node_key(name_column: str) -> Column:
    return F.concat(F.lit("name:"), name_column)
