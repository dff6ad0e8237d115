"""Validate incoming names and ranks, convert accepted records to the store's schema and report rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, NullType, NumericType, StringType

from dropsift.errors import InvalidDataError, SchemaMismatchError
from dropsift.functions.names import name_id
from dropsift.functions.numbers import RANK_LIMIT, to_stored_rank
from dropsift.operators.merge import get_latest_per_key
from dropsift.schemas import DEV_DOMAINS

FLAGS = ("available", "valid", "censored")

# Default values for dev columns that are missing from a source.
DEFAULTS = {"available": None, "valid": None, "page_rank": 0, "censored": None}


def name_rejection_reason(name: Column) -> Column:
    """Return a name's rejection reason, or null. Only U+0020 counts as a space; tabs and empty names are allowed."""
    return F.when(name.isNull(), "null_name").when(name.contains(" "), "space_in_name")


def record_rejection_reason(records: DataFrame) -> Column:
    """Return the rejection reason for a record with a ``name`` and a numeric ``page_rank``, or null if accepted."""
    rank = F.col("page_rank")
    if isinstance(records.schema["page_rank"].dataType, DoubleType):
        is_out_of_range = F.abs(rank) >= RANK_LIMIT
    else:
        is_out_of_range = rank.isNotNull() & to_stored_rank(rank).isNull()
    return (
        name_rejection_reason(F.col("name"))
        .when(F.isnan(rank), "rank_not_a_number")
        .when(is_out_of_range, "rank_out_of_range")
    )


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Keep the records that pass validation."""
    return records.filter(record_rejection_reason(records).isNull())


def get_rejected_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the ``reason`` for each rejected record, deduplicating redelivered records."""
    return (
        records.select(*columns, record_rejection_reason(records).alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def require_valid_names(df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the job on the first invalid name.

    The assertion is a filter because Spark would prune an unused column and never raise its error.
    """
    reason = name_rejection_reason(F.col("name"))
    message = F.concat_ws(": ", F.lit("Refused name"), reason, "name")
    return df.filter(F.when(reason.isNull(), True).otherwise(F.raise_error(message)))


def require_no_violations(violations: DataFrame, description: str) -> None:
    """Raise with an example row if there are any violations. Strict jobs call this before publishing."""
    if example := violations.head():
        raise InvalidDataError(f"Found {description}, such as {example.asDict()}")


def make_domains(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build dev rows from accepted records, with ``passthrough_columns`` first. Missing flags and ranks are null."""

    def column_or_null(column: str) -> Column:
        return (
            F.col(column)
            if column in records.columns
            else F.lit(None).cast(DEV_DOMAINS[column].dataType)
        )

    derived = {
        "id": name_id("name"),
        "page_rank": to_stored_rank(column_or_null("page_rank")),
    }
    return records.select(
        *passthrough_columns,
        *(
            derived.get(name, column_or_null(name)).alias(name)
            for name in DEV_DOMAINS.names
        ),
    )


def apply_defaults(source: DataFrame) -> DataFrame:
    """Select all dev columns except ``id``, filling missing columns with defaults. Existing nulls are preserved."""
    source_types = {field.name.lower(): field.dataType for field in source.schema}
    expected_types = {"name": StringType, "page_rank": NumericType} | dict.fromkeys(
        FLAGS, BooleanType
    )
    if "name" not in source_types:
        raise SchemaMismatchError(
            f"The source has no column called name, only {', '.join(source.columns)}"
        )
    for column, expected_type in expected_types.items():
        if column in source_types and not isinstance(
            source_types[column], expected_type | NullType
        ):
            raise SchemaMismatchError(
                f"The source holds {column} as {source_types[column].simpleString()}, "
                f"which does not fit {DEV_DOMAINS[column].dataType.simpleString()}"
            )
    missing_columns = {
        column: F.lit(None if column in source_types else default).cast(
            DEV_DOMAINS[column].dataType
        )
        for column, default in ({"name": None} | DEFAULTS).items()
        if not isinstance(source_types.get(column), expected_types[column])
    }
    return source.withColumns(missing_columns).select("name", *DEFAULTS)


def to_prod(domains: DataFrame) -> DataFrame:
    """Convert dev rows to the four-column production schema."""
    return domains.select(F.col("id").cast("string"), "name", "valid", "page_rank")


def get_latest_scanned_domains(scans: DataFrame) -> DataFrame:
    """Return the ``scan_id`` and dev row of each name's latest accepted scan. ``valid`` and ``censored`` are null."""
    accepted = filter_accepted_records(scans).select(
        "scan_id", "name", "available", "page_rank"
    )
    return make_domains(get_latest_per_key(accepted, ["name"], ["scan_id"]), "scan_id")


def refused_scans(scans: DataFrame) -> DataFrame:
    """Return the scans that fail validation, with the reason."""
    return get_rejected_records(scans, "scan_id", "batch_id", "name")


def get_batch_outcomes(scans: DataFrame) -> DataFrame:
    """Return each batch's ``status`` (``loaded`` or ``rolled_back``) and the id of its first rejected scan."""
    reason = record_rejection_reason(scans)
    first_rejected_id = F.min(F.when(reason.isNotNull(), F.col("scan_id")))
    return scans.groupBy("batch_id").agg(
        F.when(first_rejected_id.isNull(), "loaded")
        .otherwise("rolled_back")
        .alias("status"),
        first_rejected_id.alias("first_refused_scan_id"),
    )


def get_latest_edit_values(edits: DataFrame) -> DataFrame:
    """Return the values from each name's latest accepted edit."""
    accepted = filter_accepted_records(edits).select("edit_id", "name", *DEFAULTS)
    latest = get_latest_per_key(accepted, ["name"], ["edit_id"]).drop("edit_id")
    return latest.withColumn("page_rank", to_stored_rank(F.col("page_rank")))
