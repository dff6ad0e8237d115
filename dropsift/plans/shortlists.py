"""Jobs that build and query the shortlist of domains worth buying, and record purchase orders."""

from pyspark.sql import DataFrame, SparkSession

from dropsift import schemas
from dropsift.concurrency import run_in_parallel
from dropsift.operators import merge, records, shortlist
from dropsift.operators.orders import get_order_outcomes
from dropsift.operators.screening import Blocklist
from dropsift.plans.namespaces import DEV, open_domains
from dropsift.sources.inputs import read_blocklist_lines, read_parquet
from dropsift.sources.store import Store

HELD_BACK_TABLE = "held_back_names"


def valid_domains(spark: SparkSession, store: str) -> DataFrame:
    """Return the stored names that are available, ranked, uncensored and under a target TLD."""
    return shortlist.valid_domains(open_domains(spark, store)).select("name")


def lookup_domain(
    spark: SparkSession, store: str, name: str, *, namespace: str = "dev"
) -> DataFrame:
    """Return the stored row that exactly matches ``name``, if any."""
    return merge.lookup_domain(open_domains(spark, store, namespace=namespace), name)


def approved_domains(
    spark: SparkSession, store: str, checks: str, blocklist: str, output: str
) -> None:
    """Write the shortlist for the latest checks and given blocklist to a new directory. The store is not modified."""
    domains = open_domains(spark, store)
    check_log = read_parquet(spark, checks, schemas.AVAILABILITY_CHECKS)
    blocked_terms = Blocklist(read_blocklist_lines(spark, blocklist))
    shortlist.approved_domains(domains, check_log, blocked_terms).write.parquet(
        output, compression="zstd"
    )


def nightly_shortlist(
    spark: SparkSession, store: str, scans: str, checks: str, blocklist: str
) -> Store:
    """Upsert scans, refresh validity and apply the blocklist in one pass over the dev table, then write ``shortlist``.

    The dev table, ``refused_scans`` and the shortlist are committed atomically, so an interrupted run is safe to retry.
    """
    db = Store(spark, store)
    scan_log = read_parquet(spark, scans, schemas.DOMAIN_SCANS)
    check_log = read_parquet(spark, checks, schemas.AVAILABILITY_CHECKS)
    blocked_terms = Blocklist(read_blocklist_lines(spark, blocklist))
    with db.transaction() as transaction:
        DEV.create(transaction)
        merged = merge.upsert(
            transaction.read(DEV.table),
            DEV.shape(records.get_latest_scanned_domains(scan_log)),
        )
        run_in_parallel(
            spark,
            lambda: DEV.replace(
                transaction,
                shortlist.with_current_flags(merged, check_log, blocked_terms),
            ),
            lambda: transaction.replace(
                "refused_scans", records.refused_scans(scan_log)
            ),
        )
        transaction.replace(
            "shortlist", shortlist.valid_domains(transaction.read(DEV.table))
        )
    return db


def purchase_orders(spark: SparkSession, store: str, checks: str, orders: str) -> Store:
    """Append an order to the ``orders`` table for each available shortlisted domain that has not been ordered yet.

    No registrar is contacted. Names that cannot be ordered are written to ``held_back_names`` with their outcome.
    """
    db = Store.open(spark, store)
    check_log = read_parquet(spark, checks, schemas.AVAILABILITY_CHECKS)
    with db.transaction() as transaction:
        outcomes = get_order_outcomes(transaction.read(DEV.table), check_log)
        orderable = outcomes.filter("outcome = 'ordered'").select("ascii_name", "name")
        transaction.create(orders, orderable.schema)
        transaction.append(
            orders, orderable.join(transaction.read(orders), "ascii_name", "left_anti")
        )
        transaction.replace(HELD_BACK_TABLE, outcomes.filter("outcome <> 'ordered'"))
    return db
