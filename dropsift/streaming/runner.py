"""Write a stream to a store, applying every micro-batch exactly once.

Rows can arrive arbitrarily late and must still be processed, which rules out watermarks. The jobs therefore keep
their state in store tables and read only the part that a micro-batch can affect.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.sources.store import Store, Transaction


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without ``every`` (e.g. ``5 minutes``), the stream processes the available data and stops."""

    every: str | None = None
    max_files: int | None = None


def run_stream(
    rows: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    pace: TriggerConfig,
    finalize: Callable[[Transaction], None] = lambda transaction: None,
) -> Store:
    """Call ``process_batch`` on each micro-batch inside a transaction, and block until the stream terminates.

    The batch id is committed atomically with the batch's changes, so a batch that Spark replays after a restart
    is either applied for the first time or recognised and skipped.

    ``process_batch`` only appends. ``finalize`` rewrites whole tables from the pending rows, and is a no-op if there
    are none. A backlog that spans several batches is finalized once, at its end or otherwise by the next run.
    """
    is_backlog = pace.max_files and not pace.every

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with store.transaction() as transaction:
            if batch_id > transaction.counters.get(query_id, -1):
                process_batch(transaction, batch)
                transaction.counters[query_id] = batch_id
            if not is_backlog:
                finalize(transaction)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = rows.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", (store.root / "_streams" / name).path
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    with store.transaction() as transaction:
        finalize(transaction)
    return store


def pop_pending_rows(transaction: Transaction, table: str) -> DataFrame | None:
    """Drop a staging table from the store and return its rows, or None if it is missing or empty."""
    if table not in transaction:
        return None
    rows = transaction.read(table)
    del transaction.tables[table]
    return None if rows.isEmpty() else rows


def next_revision(transaction: Transaction, table: str) -> Column:
    """Increment a ledger's revision counter and return it as a literal column for the next append."""
    transaction.counters[table] = transaction.counters.get(table, 0) + 1
    return F.lit(transaction.counters[table]).cast("bigint")


def filter_from_min_id(ledger: DataFrame, rows: DataFrame, id_column: str) -> DataFrame:
    """Filter a ledger to ids at or above the minimum id in ``rows``.

    Ids increase over time, so Parquet statistics let Spark skip ledger data older than the oldest incoming row.
    """
    return ledger.filter(
        F.col(id_column) >= F.lit(rows.agg(F.min(id_column)).first()[0])
    )


def append_unseen(
    transaction: Transaction, table: str, rows: DataFrame, id_column: str
) -> DataFrame:
    """Append and return the distinct rows whose id is not already in the table."""
    unseen = rows.distinct()
    if table in transaction:
        seen = filter_from_min_id(transaction.read(table), rows, id_column)
        unseen = unseen.join(seen, id_column, "left_anti").select(*rows.columns)
    return transaction.append(table, unseen.sortWithinPartitions(id_column))
