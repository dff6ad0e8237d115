"""Shared query helpers: scratch stores and SQL fragments for common business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsift.operators.screening import Blocklist
from dropsift.plans.namespaces import DEV, PROD, Namespace
from dropsift.sources.inputs import read_table, table_path
from dropsift.sources.scratch import new_scratch_folder
from dropsift.sources.store import Store


def create_scratch_store(
    spark: SparkSession, data_dir: str, *namespaces: Namespace
) -> str:
    """Create a scratch store and return its path. Domain tables are attached from ``data_dir`` without copying."""
    path = new_scratch_folder(spark, "store").path
    with Store(spark, path).transaction() as transaction:
        for namespace in namespaces:
            namespace.create(transaction)
            transaction.attach(namespace.table, table_path(data_dir, namespace.table))
    return path


def read_blocklist(spark: SparkSession, data_dir: str) -> Blocklist:
    return Blocklist(read_table(spark, data_dir, "blocklist_lines"))


def with_string_id(df: DataFrame) -> DataFrame:
    """Cast ``id`` to a decimal string, since many consumers do not support unsigned 64-bit integers."""
    return df.withColumn("id", F.col("id").cast("string"))


def union_domain_tables(dev_df: DataFrame, prod_df: DataFrame) -> DataFrame:
    """Union the dev and production tables, with a leading ``table_name`` column identifying the source."""
    dev_df = with_string_id(dev_df).select(F.lit(DEV.table).alias("table_name"), "*")
    return dev_df.unionByName(
        prod_df.withColumn("table_name", F.lit(PROD.table)), allowMissingColumns=True
    )


NAME_ID_SQL = "('0x' || substr(md5(name), 1, 16))::UBIGINT::VARCHAR"
DEV_COLUMNS_SQL = "id::VARCHAR AS id, name, available, valid, page_rank, censored"
HAS_TARGET_TLD_SQL = "right(name, 4) IN ('.com', '.net', '.org')"
TLD_SQL = f"CASE WHEN {HAS_TARGET_TLD_SQL} THEN right(name, 4) ELSE 'other' END"
IS_SHORTLISTED_SQL = (
    f"(valid AND page_rank > 0 AND NOT censored AND {HAS_TARGET_TLD_SQL})"
)
SCREENED_TEXT_SQL = r"regexp_replace(lower(name), '\.[^.]*\z', '')"
FIRST_LABEL_SQL = "split_part(lower(name), '.', 1)"
STORED_RANK_SQL = "TRY_CAST(page_rank::VARCHAR AS DECIMAL(18, 3))"
IS_RANKED_SQL = "(isfinite(page_rank) AND page_rank > 0)"

REJECTION_REASON_SQL = """CASE WHEN name IS NULL THEN 'null_name' WHEN contains(name, ' ') THEN 'space_in_name'
    WHEN isnan(page_rank) THEN 'rank_not_a_number' WHEN abs(page_rank) >= 1e15 THEN 'rank_out_of_range' END"""

BLOCKLIST_TERMS_SQL = "(SELECT DISTINCT lower(trim(line_text, ' ')) AS term FROM blocklist_lines WHERE trim(line_text, ' ') <> '')"
CONTAINS_TERM_SQL = (
    f"EXISTS (FROM {BLOCKLIST_TERMS_SQL} WHERE contains({SCREENED_TEXT_SQL}, term))"
)

ANSWERED_CHECKS_SQL = "(SELECT DISTINCT check_id, name, available, checked_at FROM availability_checks WHERE available IS NOT NULL)"

LATEST_VERDICTS_SQL = f"""(
    SELECT name, available AS verdict, checked_at FROM {ANSWERED_CHECKS_SQL}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY checked_at DESC, check_id DESC) = 1)"""

REFRESHED_DOMAINS_SQL = f"""(
    SELECT * EXCLUDE (verdict) REPLACE (coalesce(verdict, valid) AS valid)
    FROM dev_domains LEFT JOIN {LATEST_VERDICTS_SQL} USING (name))"""

LATEST_DETAILS_SQL = """(
    FROM domain_details QUALIFY row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, detail_id DESC) = 1)"""

EDITED_DOMAINS_SQL = f"""(
    WITH edits AS (
        SELECT name, available, valid, {STORED_RANK_SQL} AS page_rank, censored
        FROM domain_edits WHERE {REJECTION_REASON_SQL} IS NULL
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY edit_id DESC) = 1)
    SELECT id, edits.* FROM edits JOIN dev_domains USING (name)
    UNION ALL BY NAME FROM dev_domains ANTI JOIN edits USING (name))"""


def build_latest_scans_sql(source: str = "domain_scans") -> str:
    """Build SQL that selects the latest accepted scan per name, with the dev table columns and ``scan_id``."""
    return f"""(
    SELECT {NAME_ID_SQL} AS id, name, available, NULL::BOOLEAN AS valid, {STORED_RANK_SQL} AS page_rank,
           NULL::BOOLEAN AS censored, scan_id
    FROM {source} WHERE {REJECTION_REASON_SQL} IS NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY scan_id DESC) = 1)"""


def build_upsert_sql(table: str, source_sql: str) -> str:
    """Build SQL for the result of upserting ``source_sql`` into ``table`` by name, with IDs as strings."""
    return f"""(
    WITH incoming AS {source_sql}
    FROM incoming
    UNION ALL BY NAME SELECT * REPLACE (id::VARCHAR AS id) FROM {table} ANTI JOIN incoming USING (name))"""
