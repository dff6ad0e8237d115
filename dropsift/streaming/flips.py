"""A change feed of names that were taken or became available again.

A new check must be compared with the previous and next answers, and the previous one can be arbitrarily old.
The ledger therefore stores each answer with its predecessor, and a second table stores the latest answer per name.
A micro-batch then only needs to read the ledger from the day of its earliest check onward.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsift.concurrency import run_in_parallel
from dropsift.operators.availability import (
    CHECK_ORDER,
    filter_answered_checks,
    get_latest_verdicts,
)
from dropsift.operators.history import detect_status_change
from dropsift.operators.merge import get_latest_per_key
from dropsift.operators.planning import get_known_row_count
from dropsift.operators.skew import lookup_join, with_running_values
from dropsift.schemas import AVAILABILITY_CHECKS
from dropsift.sources.inputs import stream_parquet
from dropsift.sources.scratch import cached
from dropsift.sources.store import Store, Transaction
from dropsift.streaming.runner import TriggerConfig, next_revision, run_stream

FLIP_FEED_TABLE = "flip_feed"

_LEDGER_TABLE = "flip_answers_seen"
_LATEST_ANSWERS_TABLE = "flip_newest_answers"
_ANSWER_COLUMNS = (*CHECK_ORDER, "available")


def stream_availability_flips(
    spark: SparkSession,
    store: str,
    checks: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> Store:
    """Append to ``flip_feed`` each check at which a name was ``taken`` or ``freed``.

    A late check can change the result for the next check, which then gets another entry with a higher ``revision``
    and a null ``change`` if it is no longer a flip. Use ``read_current_flips`` to get the current state.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(
            _build_timeline(transaction, filter_answered_checks(batch))
        ) as timeline:
            latest = get_latest_verdicts(timeline)
            run_in_parallel(
                spark,
                lambda: _write_timeline_changes(transaction, timeline),
                lambda: transaction.append(_LATEST_ANSWERS_TABLE, latest),
            )

    def compact_latest_answers(transaction: Transaction) -> None:
        if (
            _LATEST_ANSWERS_TABLE in transaction
            and len(transaction.tables[_LATEST_ANSWERS_TABLE].folders) > 1
        ):
            transaction.replace(
                _LATEST_ANSWERS_TABLE,
                get_latest_verdicts(transaction.read(_LATEST_ANSWERS_TABLE)),
            )

    checks_stream = stream_parquet(spark, checks, AVAILABILITY_CHECKS, pace.max_files)
    return run_stream(
        checks_stream,
        Store(spark, store),
        "availability_flips",
        process_batch,
        pace,
        compact_latest_answers,
    )


def read_current_flips(store: Store) -> DataFrame:
    """Return the flip feed entries that have not been superseded or retracted by a later revision."""
    return (
        get_latest_per_key(store.read(FLIP_FEED_TABLE), ["check_id"], ["revision"])
        .drop("revision")
        .dropna(subset="change")
    )


def _build_timeline(transaction: Transaction, incoming: DataFrame) -> DataFrame:
    """Combine and deduplicate incoming and stored answers, flagging the stored ones with ``is_known``.

    Each name's timeline starts at the stored answer just before its earliest incoming one, if there is one.
    """
    timeline = incoming.withColumn("is_known", F.lit(False))
    if _LEDGER_TABLE not in transaction:
        return timeline.distinct()

    # Filter by date: Spark supports Parquet predicate pushdown on dates, but not on timestamp_ntz.
    first_day = incoming.agg(F.min(F.to_date("checked_at"))).first()[0]
    recent_entries = transaction.read(_LEDGER_TABLE).filter(F.col("day") >= first_day)
    ledger_answers = recent_entries.select(
        "name", F.inline(F.array(F.struct(*_ANSWER_COLUMNS), _previous_answer()))
    )
    known_answers = filter_answered_checks(ledger_answers).union(
        transaction.read(_LATEST_ANSWERS_TABLE)
    )
    timeline = timeline.union(known_answers.withColumn("is_known", F.lit(True)))

    # Answers before a name's earliest incoming one share a null deduplication key, so only the latest is kept.
    earliest_incoming = incoming.groupBy("name").agg(F.min("checked_at").alias("since"))
    dedup_key = F.when(F.col("checked_at") >= F.col("since"), F.col("check_id"))
    keyed_timeline = (
        lookup_join(timeline, earliest_incoming, ["name"])
        .withColumn("slot", dedup_key)
        .drop("since")
    )
    return get_latest_per_key(
        keyed_timeline, ["name", "slot"], [*CHECK_ORDER, "is_known"]
    ).drop("slot")


def _write_timeline_changes(transaction: Transaction, timeline: DataFrame) -> None:
    """Append answers that are new or have a new predecessor to the ledger, and the resulting changes to the feed."""
    answer = F.struct(*_ANSWER_COLUMNS)
    is_known = F.col("is_known")
    previous = {"before": answer, "known_before": F.when(is_known, answer)}
    with_previous = with_running_values(
        timeline,
        ["name"],
        CHECK_ORDER,
        previous=previous,
        row_estimate=get_known_row_count(timeline),
    )

    new_flip = detect_status_change(F.col("before"))
    old_flip = F.when(is_known, detect_status_change(F.col("known_before")))
    entries = with_previous.filter(
        ~is_known | ~F.equal_null("before", "known_before")
    ).withColumns(
        {"day": F.to_date("checked_at"), "changes_feed": ~new_flip.eqNullSafe(old_flip)}
        | {f"before_{column}": F.col("before")[column] for column in _ANSWER_COLUMNS}
    )
    entries = entries.drop("is_known", "before", "known_before")
    # Cluster the entries that change the feed, so Parquet statistics can skip the rest when they are read back.
    written = transaction.append(
        _LEDGER_TABLE, entries.sortWithinPartitions("changes_feed", "day")
    )

    revision = next_revision(transaction, FLIP_FEED_TABLE)
    feed_updates = written.filter("changes_feed").withColumns(
        {"flip": detect_status_change(_previous_answer()), "revision": revision}
    )
    transaction.append(
        FLIP_FEED_TABLE,
        feed_updates.select("check_id", "name", "checked_at", "flip.*", "revision"),
    )


def _previous_answer() -> Column:
    """Build a struct of the previous answer from a ledger entry's ``before_*`` columns."""
    return F.struct(
        *(F.col(f"before_{column}").alias(column) for column in _ANSWER_COLUMNS)
    )
