"""Expose the stored domains and the shortlist through Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.plans.namespaces import DEV, get_namespace
from dropsift.schemas import TARGET_TLDS
from dropsift.sources.store import Store
from dropsift.sources.views import register_table_view

_SHORTLIST_SQL = f"""
SELECT name
FROM {{domains}}
WHERE valid AND page_rank > 0 AND NOT censored
  AND name LIKE ANY ({", ".join(f"'%{tld}'" for tld in TARGET_TLDS)})
"""


def register_views(spark: SparkSession, store: str) -> None:
    """Register the temporary views ``stored_domains`` (the dev table) and ``valid_domains`` (the shortlist).

    Both views reflect this session's writes. Call again to pick up writes from other sessions.
    """
    domain_store = Store.open(spark, store)
    register_table_view(
        "stored_domains", domain_store.root, DEV.table, domain_store.read
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW valid_domains AS {_SHORTLIST_SQL.format(domains='stored_domains')}"
    )


def query_views(spark: SparkSession, store: str, sql: str) -> DataFrame:
    """Run a SQL query against the ``stored_domains`` and ``valid_domains`` views."""
    register_views(spark, store)
    return spark.sql(sql)


def publish_to_catalog(
    spark: SparkSession, store: str, *, namespace: str = "dev"
) -> Store:
    """Point the catalog table ``dev.domains`` or ``prod.domains`` at the stored table as it is now.

    The dev table comes with the view ``dev.valid_domains``. Run this again to show later changes.
    """
    target = get_namespace(namespace)
    domain_store = Store.open(spark, store)
    with domain_store.transaction() as transaction:
        if not transaction.folders(target.table):
            target.replace(transaction, transaction.read(target.table))
    (location,), table = transaction.folders(target.table), f"{namespace}.domains"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION ?", args=[location])
    else:
        spark.catalog.createTable(
            table, location, "parquet", target.schema, description=target.comment
        )
    if target is DEV:
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.valid_domains AS {_SHORTLIST_SQL.format(domains=table)}"
        )
    return domain_store
