"""Maintenance jobs that keep the domain tables up to date."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dropsift import schemas
from dropsift.concurrency import run_in_parallel
from dropsift.operators import availability, merge, quality, records
from dropsift.operators.details import enrich_domains
from dropsift.operators.screening import Blocklist
from dropsift.operators.skew import lookup_join
from dropsift.plans.namespaces import DEV, PROD, get_namespace
from dropsift.sources.inputs import read_blocklist_lines, read_parquet
from dropsift.sources.scratch import cached
from dropsift.sources.store import Store

SCAN_BATCHES_TABLE = "scan_batches"
WIDE_DOMAINS_TABLE = "wide_domains"


def upsert_domains(
    spark: SparkSession,
    store: str,
    scans: str,
    *,
    namespace: str = "dev",
    strict: bool = False
) -> Store:
    """Upsert domains using the latest scan for each name.

    Invalid scans are written to ``refused_scans`` with a rejection reason, or fail the job if ``strict`` is set.
    """
    target = get_namespace(namespace)
    domain_store = Store(spark, store)
    scans_df = read_parquet(spark, scans, schemas.DOMAIN_SCANS)
    rejected_df = quality.check_records(scans_df, strict)
    with domain_store.transaction() as transaction:
        run_in_parallel(
            spark,
            lambda: target.upsert(
                transaction, records.get_latest_scanned_domains(scans_df)
            ),
            lambda: transaction.replace("refused_scans", rejected_df),
        )
    return domain_store


def load_scan_batches(
    spark: SparkSession, store: str, scans: str, *, namespace: str = "dev"
) -> Store:
    """Upsert domains from scan batches, loading each batch atomically.

    The ``scan_batches`` table records whether each batch's latest attempt was loaded or rolled back.
    """
    target = get_namespace(namespace)
    domain_store = Store(spark, store)
    scans_df = read_parquet(spark, scans, schemas.DOMAIN_SCANS)
    with domain_store.transaction() as transaction:
        outcomes_df = records.get_batch_outcomes(scans_df)
        transaction.create(SCAN_BATCHES_TABLE, outcomes_df.schema)
        batches_df = transaction.replace(
            SCAN_BATCHES_TABLE,
            merge.upsert(transaction.read(SCAN_BATCHES_TABLE), outcomes_df, "batch_id"),
        )
        rolled_back_df = batches_df.filter(F.col("status") == "rolled_back").select(
            "batch_id"
        )
        accepted_df = lookup_join(scans_df, rolled_back_df, ["batch_id"], "left_anti")
        target.upsert(transaction, records.get_latest_scanned_domains(accepted_df))
    return domain_store


def update_domains(
    spark: SparkSession, store: str, edits: str, *, strict: bool = False
) -> Store:
    """Update the flags and ranks of existing domains from edit requests, without inserting rows.

    Invalid edits are written to ``refused_edits`` with a rejection reason, or fail the job if ``strict`` is set.
    """
    domain_store = Store.open(spark, store)
    edits_df = read_parquet(spark, edits, schemas.DOMAIN_EDITS)
    rejected_df = quality.check_edits(edits_df, strict)
    with domain_store.transaction() as transaction:
        run_in_parallel(
            spark,
            lambda: DEV.update(transaction, records.get_latest_edit_values(edits_df)),
            lambda: transaction.replace("refused_edits", rejected_df),
        )
    return domain_store


def refresh_validity(spark: SparkSession, store: str, checks: str) -> Store:
    """Set each stored domain's ``valid`` flag from its latest availability check."""
    domain_store = Store.open(spark, store)
    checks_df = read_parquet(spark, checks, schemas.AVAILABILITY_CHECKS)
    with domain_store.transaction() as transaction:
        DEV.update(
            transaction,
            availability.get_latest_verdicts(checks_df).select(
                "name", F.col("available").alias("valid")
            ),
        )
    return domain_store


def trim_domains(spark: SparkSession, store: str, checks: str) -> Store:
    """Refresh validity, delete the domains known to be taken, and record them in ``removed_domains``."""
    domain_store = Store.open(spark, store)
    checks_df = read_parquet(spark, checks, schemas.AVAILABILITY_CHECKS)
    with domain_store.transaction() as transaction:
        refreshed_df = availability.apply_verdicts(
            transaction.read(DEV.table), availability.get_latest_verdicts(checks_df)
        )
        with cached(refreshed_df):
            removed_df = availability.filter_taken_domains(refreshed_df).select(
                "name", "id", "page_rank", "checked_at"
            )
            retained_df = availability.drop_taken_domains(refreshed_df).drop(
                "checked_at"
            )
            run_in_parallel(
                spark,
                lambda: DEV.replace(transaction, retained_df),
                lambda: transaction.replace("removed_domains", removed_df),
            )
    return domain_store


def flag_censored(
    spark: SparkSession,
    store: str,
    blocklist: str,
    *,
    mode: str = "substring",
    min_length: int = 1
) -> Store:
    """Set each stored domain's ``censored`` flag from a blocklist, matching substrings or whole tokens."""
    domain_store = Store.open(spark, store)
    matcher = Blocklist(read_blocklist_lines(spark, blocklist))
    with domain_store.transaction() as transaction:
        DEV.replace(
            transaction,
            matcher.flag(transaction.read(DEV.table), mode=mode, min_length=min_length),
        )
    return domain_store


def promote_to_prod(spark: SparkSession, store: str) -> Store:
    """Upsert all dev rows into the production table, keyed by name."""
    domain_store = Store.open(spark, store)
    with domain_store.transaction() as transaction:
        PROD.upsert(transaction, transaction.read(DEV.table))
    return domain_store


def migrate_wide_domains(
    spark: SparkSession, store: str, details: str, scans: str
) -> Store:
    """Write the dev table, enriched with scan and registration history columns, to ``wide_domains``.

    The wide table inherits the dev table's comments. The dev table is unchanged, so its readers are unaffected.
    """
    domain_store = Store.open(spark, store)
    details_df = read_parquet(spark, details, schemas.DOMAIN_DETAILS)
    scans_df = read_parquet(spark, scans, schemas.DOMAIN_SCANS)
    with domain_store.transaction() as transaction:
        wide_df = enrich_domains(transaction.read(DEV.table), details_df, scans_df)
        transaction.create(
            WIDE_DOMAINS_TABLE, wide_df.schema, transaction.tables[DEV.table].comment
        )
        transaction.replace(WIDE_DOMAINS_TABLE, wide_df)
    return domain_store
