"""Queries that import domains and export the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsift.plans import backups, imports
from dropsift.plans.namespaces import DEV, PROD
from dropsift.queries.common import (
    DEV_COLUMNS_SQL,
    NAME_ID_SQL,
    union_domain_tables,
    create_scratch_store,
    with_string_id,
)
from dropsift.sources.exports import read_export
from dropsift.sources.inputs import read_table, table_path
from dropsift.sources.scratch import new_scratch_folder
from dropsift.sources.store import Store

_LAST_LINE = "QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_id DESC) = 1"
_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

IMPORT_CSV_SQL = rf"""
WITH records AS (
    SELECT line_id, unnest(regexp_extract(line_text, '^{",".join([_CSV_FIELD] * 5)}\z',
                                          ['name', 'available', 'valid', 'page_rank', 'censored']))
    FROM import_lines WHERE file_format = 'csv'),
texts AS (
    SELECT line_id, nullif(replace(regexp_replace(COLUMNS(* EXCLUDE (line_id)), '(?s)^"(.*)"\z', '\1'), '""', '"'), '')
    FROM records)
SELECT {NAME_ID_SQL} AS id, name, available::BOOLEAN AS available, valid::BOOLEAN AS valid,
       page_rank::DECIMAL(18, 3) AS page_rank, censored::BOOLEAN AS censored
FROM texts
WHERE NOT contains(name, ' ')
  AND list_bool_and([lower(coalesce(flag, 'true')) IN ('true', 'false') FOR flag IN [available, valid, censored]])
  AND (page_rank IS NULL OR regexp_full_match(page_rank, '-?[0-9]+(\.[0-9]+)?')
                            AND TRY_CAST(page_rank AS DECIMAL(18, 3)) IS NOT NULL)
{_LAST_LINE}"""


def import_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the staged CSV lines into a new dev table and return it."""
    return _import_lines(spark, data_dir, "csv")


IMPORT_JSON_SQL = f"""
WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text END AS line
    FROM import_lines WHERE file_format = 'json'),
records AS (
    SELECT line_id, line ->> 'name' AS name, line ->> 'available' AS available, line ->> 'valid' AS valid,
           CASE WHEN json_exists(line, '$.page_rank') THEN line ->> 'page_rank' ELSE '0' END AS page_rank,
           line ->> 'censored' AS censored
    FROM objects
    WHERE json_type(line, '$.name') = 'VARCHAR'
      AND coalesce(json_type(line, '$.page_rank'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND list_bool_and([coalesce(kind, 'NULL') IN ('NULL', 'BOOLEAN')
                         FOR kind IN json_type(line, ['$.available', '$.valid', '$.censored'])]))
SELECT {NAME_ID_SQL} AS id, name, available::BOOLEAN AS available, valid::BOOLEAN AS valid,
       page_rank::DECIMAL(18, 3) AS page_rank, censored::BOOLEAN AS censored
FROM records
WHERE NOT contains(name, ' ') AND (page_rank IS NULL OR TRY_CAST(page_rank AS DECIMAL(18, 3)) IS NOT NULL)
{_LAST_LINE}"""


def import_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the staged JSON lines into a new dev table and return it."""
    return _import_lines(spark, data_dir, "json")


IMPORT_PARQUET_SQL = f"""
SELECT {NAME_ID_SQL} AS id, name, NULL::BOOLEAN AS available, valid, page_rank::DECIMAL(18, 3) AS page_rank,
       NULL::BOOLEAN AS censored
FROM (SELECT name, valid, page_rank FROM prod_domains
      UNION SELECT name, NULL, 0 FROM domain_details ANTI JOIN prod_domains USING (name))
WHERE NOT contains(name, ' ')"""


def import_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the domain details, then the production table, from Parquet into a new dev table and return it."""
    input_paths = [
        table_path(data_dir, "domain_details"),
        table_path(data_dir, "prod_domains"),
    ]
    return with_string_id(
        imports.import_files(
            spark, create_scratch_store(spark, data_dir), "parquet", input_paths
        ).read(DEV.table)
    )


EXPORT_PARQUET_SQL = EXPORT_CSV_SQL = f"""
SELECT 'dev_domains' AS table_name, {DEV_COLUMNS_SQL} FROM dev_domains
UNION ALL BY NAME SELECT 'prod_domains' AS table_name, * FROM prod_domains"""


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dev and production tables to Parquet and read them back."""
    return _export_round_trip(spark, data_dir, "parquet")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dev and production tables to pipe-delimited CSV and read them back."""
    return _export_round_trip(spark, data_dir, "csv")


def _import_lines(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    lines = read_table(spark, data_dir, "import_lines").filter(
        F.col("file_format") == file_format
    )
    store = imports.import_lines(
        Store(spark, create_scratch_store(spark, data_dir)),
        lines,
        file_format,
        ["line_id"],
    )
    return with_string_id(store.read(DEV.table))


def _export_round_trip(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    target = new_scratch_folder(spark, "export")
    backups.export_database(
        spark,
        create_scratch_store(spark, data_dir, DEV, PROD),
        target.path,
        file_format=file_format,
    )
    tables = read_export(target).tables
    return union_domain_tables(tables[DEV.table].rows, tables[PROD.table].rows)
