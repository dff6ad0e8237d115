"""Data quality queries for incoming and stored records."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import quality
from dropsift.queries.common import REJECTION_REASON_SQL
from dropsift.sources.inputs import read_table

CHECK_RECORDS_SQL = f"""
SELECT DISTINCT scan_id, batch_id, name, {REJECTION_REASON_SQL} AS reason FROM domain_scans WHERE reason IS NOT NULL"""


def check_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans that fail validation, with the rejection reason."""
    return quality.check_records(read_table(spark, data_dir, "domain_scans"))


CHECK_EDITS_SQL = f"""
SELECT DISTINCT edit_id, name, {REJECTION_REASON_SQL} AS reason FROM domain_edits WHERE reason IS NOT NULL"""


def check_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit requests that fail validation, with the rejection reason."""
    return quality.check_edits(read_table(spark, data_dir, "domain_edits"))


CHECK_KEYS_SQL = """
WITH records AS (SELECT DISTINCT edit_id, id, name FROM domain_edits)
SELECT 'id' AS key_column, id::VARCHAR AS key_value, count(*) AS records, count(DISTINCT name) AS distinct_others
FROM records GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'name', name, count(*), count(DISTINCT id)
FROM records WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1"""


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs and names that would violate key constraints if the edits were inserted as one batch."""
    return quality.check_keys(read_table(spark, data_dir, "domain_edits"), "edit_id")


CHECK_ENUMS_SQL = """
SELECT detail_id, 'domain_language' AS column_name, name, domain_language AS bad_value
FROM domain_details WHERE domain_language NOT IN ('en', 'se', 'de', 'fr', 'es')
UNION
SELECT detail_id, 'tld', name, tld FROM domain_details WHERE tld NOT IN ('.com', '.net', '.org')"""


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the languages and TLDs in the domain details that are not allowed enum values."""
    return quality.check_enums(read_table(spark, data_dir, "domain_details"))


RECONCILE_DEV_PROD_SQL = """
SELECT name, 'changed' AS status, dev.id::VARCHAR IS DISTINCT FROM prod.id AS id_differs,
       dev.valid IS DISTINCT FROM prod.valid AS valid_differs,
       dev.page_rank IS DISTINCT FROM prod.page_rank AS rank_differs
FROM dev_domains dev JOIN prod_domains prod USING (name) WHERE id_differs OR valid_differs OR rank_differs
UNION ALL BY NAME SELECT name, 'dev_only' AS status FROM dev_domains ANTI JOIN prod_domains USING (name)
UNION ALL BY NAME SELECT name, 'prod_only' AS status FROM prod_domains ANTI JOIN dev_domains USING (name)"""


def reconcile_dev_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the dev and production tables."""
    return quality.reconcile(
        read_table(spark, data_dir, "dev_domains"),
        read_table(spark, data_dir, "prod_domains"),
    )


NAME_VARIANTS_SQL = r"""
SELECT name, canonical, count(*) OVER (PARTITION BY canonical) AS variants
FROM (SELECT name, regexp_replace(regexp_replace(lower(trim(name, E' \t\r\n')), '\.\z', ''), '^www\.', '') AS canonical
      FROM dev_domains)
QUALIFY variants > 1"""


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored names that normalize to the same canonical domain."""
    return quality.find_name_variants(read_table(spark, data_dir, "dev_domains"))
