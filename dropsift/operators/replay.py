"""Rebuild the dev table from a snapshot and the event logs written since.

Events are not processed sequentially. A scan replaces the whole row and an edit replaces all its values, so a name's
final state depends only on its latest scan, edit and answered check, which a single aggregation finds.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.functions.names import name_id
from dropsift.functions.numbers import to_stored_rank
from dropsift.operators.availability import filter_answered_checks
from dropsift.operators.records import DEFAULTS, filter_accepted_records

# Events with the same timestamp are applied in this order.
_EVENT_TYPES = ("stored", "scan", "edit", "check")


def replay(
    snapshot: DataFrame, scans: DataFrame, edits: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return the dev rows after applying all accepted events, with each row's latest event time as ``written_at``.

    Edits and checks are ignored if the name was not yet stored when they occurred.
    """
    rank = to_stored_rank(F.col("page_rank"))
    logs = [
        snapshot,
        filter_accepted_records(scans).selectExpr(
            "name", "scanned_at AS time", "scan_id AS number", "available", "page_rank"
        ),
        filter_accepted_records(edits).selectExpr(
            "name", "edited_at AS time", "edit_id AS number", *DEFAULTS
        ),
    ]
    logs = [log.withColumn("page_rank", rank) for log in logs]
    logs.append(
        filter_answered_checks(checks).selectExpr(
            "name", "checked_at AS time", "check_id AS number", "available AS valid"
        )
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (log.withColumn("kind", F.lit(kind)) for kind, log in enumerate(logs)),
    )

    # The snapshot row has a null timestamp, so it sorts before every logged event.
    event = F.struct("time", "kind", "number", "id", *DEFAULTS)
    latest_by_type = events.groupBy("name").agg(
        *(
            F.max(F.when(F.col("kind") == kind, event)).alias(event_type)
            for kind, event_type in enumerate(_EVENT_TYPES)
        )
    )
    latest_full_write = F.greatest("stored", "scan", "edit")
    latest_event = F.greatest(*_EVENT_TYPES)
    return latest_by_type.filter(F.isnotnull("stored") | F.isnotnull("scan")).select(
        F.when(F.isnull("scan"), F.col("stored.id"))
        .otherwise(name_id("name"))
        .alias("id"),
        "name",
        *(
            (latest_event if column == "valid" else latest_full_write)[column].alias(
                column
            )
            for column in DEFAULTS
        ),
        latest_event["time"].alias("written_at"),
    )
