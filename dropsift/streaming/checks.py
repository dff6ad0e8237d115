"""Streaming jobs over the availability check log."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsift import schemas
from dropsift.concurrency import run_in_parallel
from dropsift.operators import availability, feeds, history
from dropsift.operators.merge import get_latest_per_key, filter_by_keys
from dropsift.operators.skew import lookup_join
from dropsift.plans.namespaces import DEV
from dropsift.sources.inputs import stream_parquet
from dropsift.sources.store import Store, Transaction
from dropsift.streaming.runner import (
    TriggerConfig,
    append_unseen,
    next_revision,
    run_stream,
    pop_pending_rows,
)

VERDICTS_TABLE = "verdicts"
TRIMMED_TABLE = "trimmed_domains"
HEALTH_TABLE = "check_health"
OUTCOMES_TABLE = "offer_outcomes"

_PENDING_VERDICTS_TABLE = "pending_verdicts"
_HEALTH_CHECKS_SEEN_TABLE = "health_checks_seen"
_OFFERS_SEEN_TABLE = "offers_seen"
_OFFER_ANSWERS_SEEN_TABLE = "offer_answers_seen"


def daily_refresh(
    spark: SparkSession,
    store: str,
    checks: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Apply the checks that arrived since the last run to the dev table, and rebuild ``trimmed_domains`` from it.

    The ``verdicts`` table keeps the latest answer per name, so a late check cannot overwrite a newer one. Taken names
    stay in the dev table, so they return to the trimmed table when they become available again. Both domain tables
    are written once per run, and only if a stored name has a new verdict.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.append(
            (
                _PENDING_VERDICTS_TABLE
                if VERDICTS_TABLE in transaction
                else VERDICTS_TABLE
            ),
            availability.get_latest_verdicts(batch),
        )

    checks_stream = _read_checks_stream(spark, checks, pace)
    return run_stream(
        checks_stream,
        Store.open(spark, store),
        "daily_refresh",
        process_batch,
        pace,
        _merge_pending_verdicts,
    )


def stream_check_health(
    spark: SparkSession,
    store: str,
    checks: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Incrementally update ``check_health`` with checks, failures, delays and latency per provider and hour."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_checks = append_unseen(
            transaction,
            _HEALTH_CHECKS_SEEN_TABLE,
            batch.drop("name", "error_text"),
            "check_id",
        )
        totals = history.aggregate_hourly_checks(new_checks)
        if HEALTH_TABLE in transaction:
            group_columns = totals.columns[:2]
            metric_columns = totals.columns[2:]
            combined = totals.union(
                transaction.read(HEALTH_TABLE).select(*totals.columns)
            )
            totals = combined.groupBy(*group_columns).agg(
                *(F.sum(column).alias(column) for column in metric_columns)
            )
        transaction.replace(
            HEALTH_TABLE,
            totals.withColumn(
                "mean_latency_ms", F.try_divide("total_latency_ms", "timed")
            ),
        )

    return run_stream(
        _read_checks_stream(spark, checks, pace),
        Store(spark, store),
        "check_health",
        process_batch,
        pace,
    )


def stream_confirm_scans(
    spark: SparkSession,
    store: str,
    scans: str,
    checks: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Append to ``offer_outcomes`` whether the first check within a day confirmed each offer of an available name.

    An offer is ``unchecked`` until such a check arrives, and is re-evaluated with a higher ``revision`` if an
    earlier check arrives late. Use ``read_current_outcomes`` to get the latest outcome per offer.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        is_scan = F.isnotnull("scan_id")
        # Add a date column: Spark supports Parquet predicate pushdown on dates, but not on timestamp_ntz.
        offers = feeds.select_offers(batch.filter(is_scan)).withColumn(
            "day", F.to_date("scanned_at")
        )
        answers = availability.filter_answered_checks(
            batch.filter(~is_scan)
        ).withColumn("day", F.to_date("checked_at"))
        offers, answers = run_in_parallel(
            spark,
            partial(append_unseen, transaction, _OFFERS_SEEN_TABLE, offers, "scan_id"),
            partial(
                append_unseen,
                transaction,
                _OFFER_ANSWERS_SEEN_TABLE,
                answers,
                "check_id",
            ),
        )
        if OUTCOMES_TABLE in transaction:
            changed_keys = offers.select("name", "day").union(
                answers.select("name", "day")
            )
            offers, answers = _get_affected_offers_and_answers(
                transaction, changed_keys
            )
        outcomes = feeds.confirm_offers(offers.drop("day"), answers)
        transaction.append(
            OUTCOMES_TABLE,
            outcomes.withColumn("revision", next_revision(transaction, OUTCOMES_TABLE)),
        )

    scans_stream = stream_parquet(spark, scans, schemas.DOMAIN_SCANS, pace.max_files)
    combined_stream = scans_stream.select(
        "scan_id", "name", "available", "scanned_at"
    ).unionByName(
        availability.filter_answered_checks(_read_checks_stream(spark, checks, pace)),
        allowMissingColumns=True,
    )
    return run_stream(
        combined_stream, Store(spark, store), "confirm_scans", process_batch, pace
    )


def read_current_outcomes(store: Store) -> DataFrame:
    """Return the latest outcome for each offer in ``offer_outcomes``."""
    return get_latest_per_key(
        store.read(OUTCOMES_TABLE), ["scan_id"], ["revision"]
    ).drop("revision")


def _merge_pending_verdicts(transaction: Transaction) -> None:
    """Merge pending verdicts into ``verdicts``, and refresh the domain tables if a stored name has a new verdict."""
    needs_refresh = VERDICTS_TABLE in transaction and TRIMMED_TABLE not in transaction
    if (pending := pop_pending_rows(transaction, _PENDING_VERDICTS_TABLE)) is not None:
        existing = transaction.read(VERDICTS_TABLE)
        latest = transaction.replace(
            VERDICTS_TABLE, availability.get_latest_verdicts(existing.union(pending))
        )
        new_verdicts = latest.join(existing, ["name", "check_id"], "left_anti")
        needs_refresh = (
            needs_refresh
            or not filter_by_keys(transaction.read(DEV.table), new_verdicts).isEmpty()
        )
    if needs_refresh:
        refreshed = availability.apply_verdicts(
            transaction.read(DEV.table), transaction.read(VERDICTS_TABLE)
        )
        run_in_parallel(
            refreshed.sparkSession,
            lambda: DEV.replace(transaction, refreshed.drop("checked_at")),
            lambda: transaction.replace(
                TRIMMED_TABLE, availability.drop_taken_domains(refreshed)
            ),
        )


def _read_checks_stream(
    spark: SparkSession, path: str, pace: TriggerConfig
) -> DataFrame:
    return stream_parquet(spark, path, schemas.AVAILABILITY_CHECKS, pace.max_files)


def _get_affected_offers_and_answers(
    transaction: Transaction, changed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the offers that the changed (``name``, ``day``) keys may affect, and the answers to re-evaluate them."""
    start_day, offers_end, answers_end = changed_keys.agg(
        F.date_sub(F.min("day"), 1), F.max("day"), F.date_add(F.max("day"), 1)
    ).first()
    names = changed_keys.select("name").distinct()

    def read_affected_rows(table: str, end_day: date) -> DataFrame:
        return lookup_join(
            transaction.read(table).filter(F.col("day").between(start_day, end_day)),
            names,
            ["name"],
        )

    return read_affected_rows(_OFFERS_SEEN_TABLE, offers_end), read_affected_rows(
        _OFFER_ANSWERS_SEEN_TABLE, answers_end
    )
