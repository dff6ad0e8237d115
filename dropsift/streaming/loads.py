"""Streaming jobs that ingest listing pages and scans into a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsift import schemas
from dropsift.concurrency import run_in_parallel
from dropsift.functions.pages import PageLayout
from dropsift.operators import feeds, listings, records
from dropsift.operators.merge import get_latest_per_key, filter_by_keys
from dropsift.operators.screening import Blocklist
from dropsift.plans.namespaces import DEV
from dropsift.sources.inputs import read_blocklist_lines, stream_parquet
from dropsift.sources.scratch import cached
from dropsift.sources.store import Store, Transaction
from dropsift.streaming.runner import (
    TriggerConfig,
    append_unseen,
    filter_from_min_id,
    run_stream,
    pop_pending_rows,
)

APPLIED_SCANS_TABLE = "applied_scans"
ALERTS_TABLE = "candidate_alerts"

_PENDING_LISTED_TABLE = "pending_listed_domains"
_PENDING_SCANS_TABLE = "pending_scans"


def stream_ingest_listings(
    spark: SparkSession,
    store: str,
    pages: str,
    *,
    layout: PageLayout = PageLayout(),
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Ingest the domain names from each listing page as it is captured.

    Invalid pages and names are quarantined in ``streamed_set_aside_captures`` and ``streamed_set_aside_names``.
    """

    def process_batch(transaction: Transaction, captures: DataFrame) -> None:
        with cached(
            listings.parse_captures(captures, layout).drop("title", "rank_texts")
        ) as parsed:
            valid_captures = listings.filter_valid_captures(parsed)
            rejected_captures = listings.set_aside_captures(parsed)
            rejected_names = listings.set_aside_names(valid_captures)
            run_in_parallel(
                spark,
                lambda: transaction.append(
                    _PENDING_LISTED_TABLE,
                    listings.extract_listed_domains(valid_captures),
                ),
                lambda: append_unseen(
                    transaction,
                    "streamed_set_aside_captures",
                    rejected_captures,
                    "capture_id",
                ),
                lambda: append_unseen(
                    transaction,
                    "streamed_set_aside_names",
                    rejected_names,
                    "capture_id",
                ),
            )

    def upsert_pending(transaction: Transaction) -> None:
        DEV.create(transaction)
        if (
            pending := pop_pending_rows(transaction, _PENDING_LISTED_TABLE)
        ) is not None:
            DEV.upsert_written(transaction, pending.distinct())

    pages_stream = stream_parquet(spark, pages, schemas.LISTING_PAGES, pace.max_files)
    return run_stream(
        pages_stream,
        Store(spark, store),
        "ingest_listings",
        process_batch,
        pace,
        upsert_pending,
    )


def stream_upsert_scans(
    spark: SparkSession,
    store: str,
    scans: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Upsert possibly duplicated or out-of-order scans into the dev table, keeping the highest scan id per name.

    Invalid scans are quarantined in ``streamed_refused_scans``.
    """

    def stage_newer_scans(transaction: Transaction, batch: DataFrame) -> None:
        latest_scans = records.get_latest_scanned_domains(batch)
        if APPLIED_SCANS_TABLE in transaction:
            existing_scans = filter_from_min_id(
                transaction.read(APPLIED_SCANS_TABLE), batch, "scan_id"
            )
            max_scan_ids = existing_scans.groupBy("name").agg(
                F.max("scan_id").alias("best_id")
            )
            is_newer = F.isnull("best_id") | (F.col("scan_id") > F.col("best_id"))
            latest_scans = latest_scans.join(max_scan_ids, "name", "left").filter(
                is_newer
            )
        applied = transaction.append(
            APPLIED_SCANS_TABLE,
            latest_scans.select("scan_id", "name", "available", "page_rank"),
        )
        transaction.append(_PENDING_SCANS_TABLE, applied)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        run_in_parallel(
            spark,
            lambda: stage_newer_scans(transaction, batch),
            lambda: append_unseen(
                transaction,
                "streamed_refused_scans",
                records.refused_scans(batch),
                "scan_id",
            ),
        )

    def upsert_pending(transaction: Transaction) -> None:
        DEV.create(transaction)
        if (pending := pop_pending_rows(transaction, _PENDING_SCANS_TABLE)) is not None:
            DEV.upsert_written(
                transaction,
                records.make_domains(
                    get_latest_per_key(pending, ["name"], ["scan_id"])
                ),
            )

    scans_stream = stream_parquet(spark, scans, schemas.DOMAIN_SCANS, pace.max_files)
    return run_stream(
        scans_stream,
        Store(spark, store),
        "upsert_scans",
        process_batch,
        pace,
        upsert_pending,
    )


def read_domains_with_scan_ids(store: Store) -> DataFrame:
    """Return the dev table with the last ``scan_id`` the stream applied to each row, or null if there is none."""
    snapshot = store.snapshot()
    max_scan_ids = (
        snapshot.read(APPLIED_SCANS_TABLE)
        .groupBy("name")
        .agg(F.max("scan_id").alias("scan_id"))
    )
    return (
        snapshot.read(DEV.table)
        .join(max_scan_ids, "name", "left")
        .select(*DEV.schema.names, "scan_id")
    )


def stream_candidate_alerts(
    spark: SparkSession,
    store: str,
    scans: str,
    blocklist: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Append one row to ``candidate_alerts`` for each available, ranked name that is not blocklisted or already stored.

    The alerts table is the stream's only state, so a restored store does not emit duplicate alerts.
    """
    target_store = Store.open(spark, store)
    blocked_terms = Blocklist(read_blocklist_lines(spark, blocklist))

    def process_batch(transaction: Transaction, offers: DataFrame) -> None:
        allowed_offers = (
            blocked_terms.flag(offers).filter(~F.col("censored")).drop("censored")
        )
        transaction.create(ALERTS_TABLE, allowed_offers.schema)
        known_names = (
            transaction.read(DEV.table)
            .select("name")
            .union(transaction.read(ALERTS_TABLE).select("name"))
        )
        with cached(
            get_latest_per_key(allowed_offers, ["name"], ["scan_id"])
        ) as candidates:
            transaction.append(
                ALERTS_TABLE,
                candidates.join(
                    filter_by_keys(known_names, candidates), "name", "left_anti"
                ),
            )

    scans_stream = stream_parquet(spark, scans, schemas.DOMAIN_SCANS, pace.max_files)
    offers_stream = feeds.filter_tld(
        feeds.filter_ranked(feeds.filter_available(scans_stream))
    )
    valid_offers = offers_stream.filter(
        records.name_rejection_reason(F.col("name")).isNull()
    ).select("name", "scan_id", "page_rank")
    return run_stream(
        valid_offers, target_store, "candidate_alerts", process_batch, pace
    )
