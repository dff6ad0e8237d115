"""Queries on the shortlist of domains worth buying."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import shortlist
from dropsift.plans import shortlists, sql_access, upkeep
from dropsift.plans.namespaces import DEV
from dropsift.queries.common import (
    EDITED_DOMAINS_SQL,
    CONTAINS_TERM_SQL,
    LATEST_DETAILS_SQL,
    REFRESHED_DOMAINS_SQL,
    IS_SHORTLISTED_SQL,
    LATEST_VERDICTS_SQL,
    HAS_TARGET_TLD_SQL,
    read_blocklist,
    build_latest_scans_sql,
    create_scratch_store,
    build_upsert_sql,
)
from dropsift.schemas import SHORTLIST
from dropsift.sources.inputs import read_parquet, read_table, table_path
from dropsift.sources.scratch import new_scratch_folder

VALID_DOMAINS_SQL = f"SELECT name FROM dev_domains WHERE {IS_SHORTLISTED_SQL}"


def valid_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored domain names that are valid, ranked, uncensored and under a target TLD."""
    return shortlist.valid_domains(read_table(spark, data_dir, "dev_domains")).select(
        "name"
    )


VALID_DOMAINS_VIEW_SQL = (
    f"SELECT name FROM {EDITED_DOMAINS_SQL} WHERE {IS_SHORTLISTED_SQL}"
)


def valid_domains_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the shortlist's SQL view after applying edits to the underlying table."""
    store = create_scratch_store(spark, data_dir, DEV)
    sql_access.register_views(spark, store)
    upkeep.update_domains(spark, store, table_path(data_dir, "domain_edits"))
    return spark.sql("SELECT name FROM valid_domains")


APPROVED_DOMAINS_SQL = f"""
SELECT name, page_rank FROM {REFRESHED_DOMAINS_SQL} WHERE valid AND page_rank > 0 AND {HAS_TARGET_TLD_SQL} AND NOT {CONTAINS_TERM_SQL}"""


def approved_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shortlist using the latest availability checks and the current blocklist."""
    store = create_scratch_store(spark, data_dir, DEV)
    output_path = new_scratch_folder(spark, "approved").path
    checks_path = table_path(data_dir, "availability_checks")
    blocklist_path = table_path(data_dir, "blocklist_lines")
    shortlists.approved_domains(spark, store, checks_path, blocklist_path, output_path)
    return read_parquet(spark, output_path, SHORTLIST)


NIGHTLY_SHORTLIST_SQL = f"""
SELECT name, page_rank FROM {build_upsert_sql("dev_domains", build_latest_scans_sql())} LEFT JOIN {LATEST_VERDICTS_SQL} USING (name)
WHERE coalesce(verdict, valid) AND page_rank > 0 AND {HAS_TARGET_TLD_SQL} AND NOT {CONTAINS_TERM_SQL}"""


def nightly_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shortlist after upserting scans, refreshing validity and applying the blocklist."""
    input_paths = (
        table_path(data_dir, table)
        for table in ("domain_scans", "availability_checks", "blocklist_lines")
    )
    return shortlists.nightly_shortlist(
        spark, create_scratch_store(spark, data_dir, DEV), *input_paths
    ).read("shortlist")


SHORTLIST_CHANGES_SQL = f"""
WITH stored AS (SELECT *, coalesce({IS_SHORTLISTED_SQL}, false) AS listed FROM dev_domains),
current AS (
    SELECT *, coalesce({IS_SHORTLISTED_SQL}, false) AS listed
    FROM (SELECT * REPLACE ({CONTAINS_TERM_SQL} AS censored) FROM {REFRESHED_DOMAINS_SQL}))
SELECT name, CASE WHEN current.listed THEN 'added' ELSE 'removed' END AS change,
       stored.valid IS DISTINCT FROM current.valid AS valid_changed,
       stored.censored IS DISTINCT FROM current.censored AS censored_changed
FROM stored JOIN current USING (name) WHERE stored.listed <> current.listed"""


def shortlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains added to or removed from the shortlist by new checks and the current blocklist."""
    domains = read_table(spark, data_dir, "dev_domains")
    checks = read_table(spark, data_dir, "availability_checks")
    return shortlist.shortlist_changes(domains, checks, read_blocklist(spark, data_dir))


AUDIT_STORED_FLAGS_SQL = f"""
SELECT *, count(*) AS names
FROM (SELECT 'valid' AS flag, valid AS stored, coalesce(verdict, valid) AS current
      FROM dev_domains LEFT JOIN {LATEST_VERDICTS_SQL} USING (name)
      UNION ALL SELECT 'censored', censored, {CONTAINS_TERM_SQL} FROM dev_domains)
GROUP BY ALL"""


def audit_stored_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the stored flags have drifted from the latest checks and the current blocklist."""
    domains = read_table(spark, data_dir, "dev_domains")
    checks = read_table(spark, data_dir, "availability_checks")
    return shortlist.audit_stored_flags(
        domains, checks, read_blocklist(spark, data_dir)
    )


SHORTLIST_FUNNEL_SQL = f"""
WITH rules(step, rule_name) AS (VALUES (1, 'valid'), (2, 'ranked'), (3, 'ending'), (4, 'uncensored')),
tested AS (
    SELECT 1 AS step, valid AS outcome FROM dev_domains
    UNION ALL SELECT 2, page_rank > 0 FROM dev_domains WHERE valid
    UNION ALL SELECT 3, {HAS_TARGET_TLD_SQL} FROM dev_domains WHERE valid AND page_rank > 0
    UNION ALL SELECT 4, NOT censored FROM dev_domains WHERE valid AND page_rank > 0 AND {HAS_TARGET_TLD_SQL})
SELECT step, rule_name, count(tested.step) AS entered, count(*) FILTER (outcome) AS passed,
       count(tested.step) - count(outcome) AS undecided, count(*) FILTER (NOT outcome) AS failed
FROM rules LEFT JOIN tested USING (step) GROUP BY ALL"""


def shortlist_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored domains filtered out by each shortlist rule."""
    return shortlist.compute_shortlist_funnel(
        read_table(spark, data_dir, "dev_domains")
    )


TOP_DOMAINS_PER_TLD_SQL = f"""
SELECT right(name, 4) AS tld, (row_number() OVER (PARTITION BY tld ORDER BY page_rank DESC, name))::INT AS place,
       name, page_rank
FROM dev_domains WHERE {IS_SHORTLISTED_SQL} QUALIFY place <= 100"""


def top_domains_per_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 shortlisted domains by page rank for each target TLD."""
    return shortlist.get_top_domains_per_tld(read_table(spark, data_dir, "dev_domains"))


ENRICH_SHORTLIST_SQL = f"""
SELECT name, page_rank, length(name)::INT AS name_length, updated_at, domain_status, domain_language, whois_birth,
       backlink_count, traffic_rank
FROM dev_domains LEFT JOIN {LATEST_DETAILS_SQL} USING (name) WHERE {IS_SHORTLISTED_SQL}"""


def enrich_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the shortlist with each domain's latest registration and traffic details."""
    domains = read_table(spark, data_dir, "dev_domains")
    details = read_table(spark, data_dir, "domain_details")
    return shortlist.enrich_shortlist(domains, details)


TLD_SIBLINGS_SQL = f"""
SELECT name[:-5] AS stem,
       coalesce(max(state) FILTER (name LIKE '%.com'), 'absent') AS com_state,
       coalesce(max(state) FILTER (name LIKE '%.net'), 'absent') AS net_state,
       coalesce(max(state) FILTER (name LIKE '%.org'), 'absent') AS org_state,
       (count(*) FILTER (valid))::INT AS free_count, max(page_rank) FILTER (valid) AS best_rank
FROM (SELECT *, CASE WHEN valid THEN 'free' WHEN NOT valid THEN 'taken' ELSE 'unknown' END AS state FROM dev_domains)
WHERE {HAS_TARGET_TLD_SQL} GROUP BY stem"""


def tld_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the availability of each domain stem across the three target TLDs."""
    return shortlist.get_tld_siblings(read_table(spark, data_dir, "dev_domains"))


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shortlisted domain with its ASCII name and outcome: ordered, or the reason it was held back."""
    store = create_scratch_store(spark, data_dir, DEV)
    checks_path = table_path(data_dir, "availability_checks")
    snapshot = shortlists.purchase_orders(
        spark, store, checks_path, "orders"
    ).snapshot()
    orders = snapshot.read("orders").selectExpr(
        "name", "ascii_name", "'ordered' AS outcome"
    )
    return orders.union(snapshot.read(shortlists.HELD_BACK_TABLE))
