"""Jobs that export a store, restore it, and recover its dev table from logs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropsift import schemas
from dropsift.concurrency import run_in_parallel
from dropsift.errors import ExportError
from dropsift.functions.times import utc_literal
from dropsift.operators import quality
from dropsift.operators.replay import replay
from dropsift.plans.namespaces import DEV, NAMESPACES
from dropsift.sources.exports import Export, ExportedTable, read_export, write_export
from dropsift.sources.inputs import read_parquet
from dropsift.sources.location import Location
from dropsift.sources.store import Store

REPLAYED_TABLE = "replayed_domains"


def export_database(
    spark: SparkSession, store: str, target: str, *, file_format: str = "parquet"
) -> None:
    """Export a consistent snapshot of all tables in a store as ZSTD Parquet or pipe-delimited CSV."""
    snapshot = Store.open(spark, store).snapshot()
    tables = {
        name: ExportedTable(snapshot.read(name), table.comment)
        for name, table in snapshot.tables.items()
    }
    write_export(
        Export(tables, snapshot.counters), Location(spark, target), file_format
    )


def import_database(
    spark: SparkSession,
    store: str,
    source: str,
    *,
    unchecked: bool = False,
    report: str | None = None,
) -> Store:
    """Atomically restore all tables from an export. None of them may already exist in the store.

    Unless ``unchecked`` is set, any name or key constraint violation in a domain table aborts the import. The
    violating rows are written to the ``report`` directory, if given.
    """
    db = Store(spark, store)
    tables, counters = read_export(Location(spark, source))
    with db.transaction() as transaction:
        if existing_tables := sorted(name for name in tables if name in transaction):
            raise ExportError(
                f"The store at {store} has these tables already: {', '.join(existing_tables)}"
            )
        for name, table in tables.items():
            transaction.create(name, table.rows.schema, table.comment)
        transaction.replace_all({name: table.rows for name, table in tables.items()})
        transaction.counters |= counters
        to_validate = (
            []
            if unchecked
            else [
                namespace
                for namespace in NAMESPACES.values()
                if namespace.table in tables
            ]
        )
        run_in_parallel(
            spark,
            *(
                partial(ns.enforce, transaction.read(ns.table), report)
                for ns in to_validate
            ),
        )
    return db


def replay_store(
    spark: SparkSession,
    store: str,
    old: str,
    scans: str,
    edits: str,
    checks: str,
    *,
    until: datetime | None = None,
) -> Store:
    """Recover the dev table by replaying the logs up to ``until`` (UTC) on top of the Parquet backup at ``old``.

    ``replayed_domains`` holds the same rows with their last write time. Rejected records go to ``refused_scans``
    and ``refused_edits``. All four tables are committed atomically.
    """

    def read_log(path: str, schema: StructType, timestamp_col: str) -> DataFrame:
        df = read_parquet(spark, path, schema)
        return df.filter(F.col(timestamp_col) <= utc_literal(until)) if until else df

    db = Store(spark, store)
    backup = read_parquet(spark, old, DEV.schema)
    scan_log = read_log(scans, schemas.DOMAIN_SCANS, "scanned_at")
    edit_log = read_log(edits, schemas.DOMAIN_EDITS, "edited_at")
    recovered = replay(
        backup,
        scan_log,
        edit_log,
        read_log(checks, schemas.AVAILABILITY_CHECKS, "checked_at"),
    )
    rejected = {
        "refused_scans": quality.check_records(scan_log),
        "refused_edits": quality.check_edits(edit_log),
    }
    with db.transaction() as transaction:
        transaction.replace_all({REPLAYED_TABLE: recovered, **rejected})
        DEV.replace(transaction, DEV.shape(transaction.read(REPLAYED_TABLE)))
    return db
