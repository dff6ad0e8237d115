"""Queries that build domain records and update the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import merge, records
from dropsift.plans import backups, namespaces, upkeep
from dropsift.plans.namespaces import DEV, PROD
from dropsift.queries.common import (
    ANSWERED_CHECKS_SQL,
    DEV_COLUMNS_SQL,
    EDITED_DOMAINS_SQL,
    NAME_ID_SQL,
    REJECTION_REASON_SQL,
    REFRESHED_DOMAINS_SQL,
    STORED_RANK_SQL,
    build_latest_scans_sql,
    create_scratch_store,
    build_upsert_sql,
    with_string_id,
)
from dropsift.sources.inputs import read_table, table_path

OPEN_DOMAINS_SQL = f"SELECT {DEV_COLUMNS_SQL} FROM dev_domains"


def open_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from existing files, reopen it and return its dev table."""
    store = create_scratch_store(spark, data_dir)
    namespaces.create_domains(
        spark, store, adopt=table_path(data_dir, DEV.table), unchecked=True
    )
    return with_string_id(namespaces.open_domains(spark, store))


MAKE_DOMAINS_SQL = f"""
SELECT DISTINCT scan_id, {NAME_ID_SQL} AS id, name, available, NULL::BOOLEAN AS valid, {STORED_RANK_SQL} AS page_rank,
       NULL::BOOLEAN AS censored
FROM domain_scans WHERE {REJECTION_REASON_SQL} IS NULL"""


def make_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a domain record for each accepted scan."""
    scans = read_table(spark, data_dir, "domain_scans").select(
        "scan_id", "name", "available", "page_rank"
    )
    return with_string_id(
        records.make_domains(
            records.filter_accepted_records(scans).distinct(), "scan_id"
        )
    )


APPLY_DEFAULTS_SQL = """
SELECT DISTINCT name, NULL::BOOLEAN AS available, NULL::BOOLEAN AS valid, 0::DECIMAL(18, 3) AS page_rank,
       NULL::BOOLEAN AS censored
FROM domain_details"""


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct domains in the details table, with defaults for the missing dev columns."""
    return records.apply_defaults(
        read_table(spark, data_dir, "domain_details")
    ).distinct()


UPSERT_DOMAINS_SQL = f"SELECT {DEV_COLUMNS_SQL} FROM {build_upsert_sql('dev_domains', build_latest_scans_sql())}"


def upsert_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table after upserting the latest accepted scan for each domain."""
    store = upkeep.upsert_domains(
        spark,
        create_scratch_store(spark, data_dir, DEV),
        table_path(data_dir, "domain_scans"),
    )
    return with_string_id(store.read(DEV.table))


UPSERT_PROD_SQL = f"SELECT id, name, valid, page_rank FROM {build_upsert_sql('prod_domains', build_latest_scans_sql())}"


def upsert_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production table after upserting the latest accepted scan for each domain."""
    store = create_scratch_store(spark, data_dir, PROD)
    scans_path = table_path(data_dir, "domain_scans")
    return upkeep.upsert_domains(spark, store, scans_path, namespace="prod").read(
        PROD.table
    )


_CLEAN_BATCHES = f"(FROM domain_scans QUALIFY count({REJECTION_REASON_SQL}) OVER (PARTITION BY batch_id) = 0)"
LOAD_SCAN_BATCHES_SQL = f"SELECT {DEV_COLUMNS_SQL} FROM {build_upsert_sql('dev_domains', build_latest_scans_sql(_CLEAN_BATCHES))}"


def load_scan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table after loading only the batches with no rejected scans."""
    store = upkeep.load_scan_batches(
        spark,
        create_scratch_store(spark, data_dir, DEV),
        table_path(data_dir, "domain_scans"),
    )
    return with_string_id(store.read(DEV.table))


UPDATE_DOMAINS_SQL = f"SELECT {DEV_COLUMNS_SQL} FROM {EDITED_DOMAINS_SQL}"


def update_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table after overwriting each stored domain's values with its latest accepted edit."""
    store = upkeep.update_domains(
        spark,
        create_scratch_store(spark, data_dir, DEV),
        table_path(data_dir, "domain_edits"),
    )
    return with_string_id(store.read(DEV.table))


REFRESH_VALIDITY_SQL = f"SELECT {DEV_COLUMNS_SQL} FROM {REFRESHED_DOMAINS_SQL}"


def refresh_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table with ``valid`` set from each domain's latest successful check."""
    store = create_scratch_store(spark, data_dir, DEV)
    checks_path = table_path(data_dir, "availability_checks")
    return with_string_id(
        upkeep.refresh_validity(spark, store, checks_path).read(DEV.table)
    )


TRIM_DOMAINS_SQL = f"SELECT name, id::VARCHAR AS id, page_rank, checked_at FROM {REFRESHED_DOMAINS_SQL} WHERE NOT valid"


def trim_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove taken domains from the dev table and return the removed rows."""
    store = create_scratch_store(spark, data_dir, DEV)
    checks_path = table_path(data_dir, "availability_checks")
    return with_string_id(
        upkeep.trim_domains(spark, store, checks_path).read("removed_domains")
    )


TO_PROD_SQL = "SELECT id::VARCHAR AS id, name, valid, page_rank FROM dev_domains"


def to_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dev table to the production schema."""
    return records.to_prod(read_table(spark, data_dir, "dev_domains"))


PROMOTE_TO_PROD_SQL = f"FROM {build_upsert_sql('prod_domains', f'({TO_PROD_SQL})')}"


def promote_to_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production table after upserting every dev row into it."""
    return upkeep.promote_to_prod(
        spark, create_scratch_store(spark, data_dir, DEV, PROD)
    ).read(PROD.table)


LOOKUP_DOMAINS_SQL = """
SELECT name, id IS NOT NULL AS found, id::VARCHAR AS id, available, valid, page_rank, censored
FROM (SELECT DISTINCT name FROM domain_edits WHERE name IS NOT NULL) LEFT JOIN dev_domains USING (name)"""


def lookup_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the dev table record for each domain referenced by an edit."""
    domains = read_table(spark, data_dir, "dev_domains")
    edits = read_table(spark, data_dir, "domain_edits")
    return with_string_id(merge.lookup_domains(domains, edits))


LATEST_PER_NAME_SQL = """
SELECT name, check_id, available, checked_at, provider, count(*) OVER (PARTITION BY name) AS writes
FROM (SELECT DISTINCT * FROM availability_checks)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY check_id DESC) = 1"""


def latest_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the check log, keeping each domain's latest row by ``check_id``."""
    checks = read_table(spark, data_dir, "availability_checks")
    return merge.get_latest_per_name(
        checks.select("name", "check_id", "available", "checked_at", "provider"),
        ["check_id"],
    )


def _build_last_values_sql(columns: str, condition: str) -> str:
    """Build SQL for each column's last value among rows matching ``condition``, where ``{0}`` is the column name."""
    template = "first({0} ORDER BY place DESC) FILTER (" + condition + ") AS {0}"
    return ", ".join(template.format(column) for column in columns.split())


MIGRATE_WIDE_DOMAINS_SQL = f"""
WITH placed AS (
    SELECT *, (updated_at, detail_id) AS place,
           lag(domain_status IGNORE NULLS) OVER (PARTITION BY name ORDER BY updated_at, detail_id) AS status_before
    FROM (SELECT DISTINCT * FROM domain_details)),
known AS (
    SELECT name, {_build_last_values_sql("domain_status status_reason", "domain_status IS NOT NULL")},
           max(updated_at) FILTER (domain_status IS NOT NULL AND domain_status IS DISTINCT FROM status_before)
               AS status_updated_at,
           max(updated_at) AS updated_at, {_build_last_values_sql("tld", "{0} IN ('.com', '.net', '.org')")},
           {_build_last_values_sql("domain_language", "{0} IN ('en', 'se', 'de', 'fr', 'es')")},
           {_build_last_values_sql("whois_birth archive_years backlink_count traffic_rank", "{0} >= 0")},
           {_build_last_values_sql("whois_country whois_org whois_email whois_phone", "{0} IS NOT NULL")}
    FROM placed GROUP BY name),
seen AS (SELECT name, min(scanned_at) AS created_at, max(dropped_on) AS dropped_on FROM domain_scans GROUP BY name)
SELECT {DEV_COLUMNS_SQL}, length(name)::INT AS name_length, created_at, dropped_on, known.* EXCLUDE (name)
FROM dev_domains LEFT JOIN seen USING (name) LEFT JOIN known USING (name)"""


def migrate_wide_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table migrated to the wide schema and enriched with scan and registration history."""
    input_paths = (
        table_path(data_dir, table) for table in ("domain_details", "domain_scans")
    )
    store = upkeep.migrate_wide_domains(
        spark, create_scratch_store(spark, data_dir, DEV), *input_paths
    )
    return with_string_id(store.read(upkeep.WIDE_DOMAINS_TABLE))


REPLAY_STORE_SQL = f"""
WITH writes AS (
    SELECT {DEV_COLUMNS_SQL}, NULL::TIMESTAMP AS time, 0 AS kind, 0 AS number FROM dev_domains
    UNION ALL BY NAME
    SELECT {NAME_ID_SQL} AS id, name, available, {STORED_RANK_SQL} AS page_rank, scanned_at AS time, 1 AS kind,
           scan_id AS number
    FROM domain_scans WHERE {REJECTION_REASON_SQL} IS NULL
    UNION ALL BY NAME
    SELECT name, available, valid, {STORED_RANK_SQL} AS page_rank, censored, edited_at AS time, 2 AS kind, edit_id AS number
    FROM domain_edits WHERE {REJECTION_REASON_SQL} IS NULL
    UNION ALL BY NAME
    SELECT name, available AS valid, checked_at AS time, 3 AS kind, check_id AS number FROM {ANSWERED_CHECKS_SQL}),
applied AS (
    SELECT *, row_number() OVER in_order AS place FROM writes
    WINDOW in_order AS (PARTITION BY name ORDER BY time NULLS FIRST, kind, number)
    QUALIFY min(kind) OVER in_order <= 1)
SELECT {_build_last_values_sql("id", "kind <= 1")}, name, {_build_last_values_sql("available", "kind <= 2")},
       {_build_last_values_sql("valid", "true")}, {_build_last_values_sql("page_rank censored", "kind <= 2")}, max(time) AS written_at
FROM applied GROUP BY name"""


def replay_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table after replaying all scans, edits and checks in event-time order."""
    tables = (DEV.table, "domain_scans", "domain_edits", "availability_checks")
    store = backups.replay_store(
        spark,
        create_scratch_store(spark, data_dir),
        *(table_path(data_dir, name) for name in tables),
    )
    return with_string_id(store.read(backups.REPLAYED_TABLE))
