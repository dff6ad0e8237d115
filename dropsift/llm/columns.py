"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPEAT_BATCH_SIZE = 2**16


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string is divisible by ``num_folds``. Null ids are held out."""
    return (
        F.crc32(null_to_empty(F.col("doc_id").cast("string")).cast("binary"))
        % num_folds
        == 0
    )


def row_key(docs: DataFrame) -> Column:
    """Build a join key from the id and text hash that matches results to documents even with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def alias_input_columns(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Alias the input columns to avoid collisions with temporary columns.

    Returns the aliased DataFrame and a mapping from each original name to its aliased column.
    """
    aliases = [f"_given_{i}" for i in range(len(df.columns))]
    return df.toDF(*aliases), dict(zip(df.columns, map(F.col, aliases)))


def restore_columns_with_results(
    df: DataFrame, inputs: dict[str, Column], results: dict[str, Column]
) -> DataFrame:
    """Restore the aliased input columns and append the results. A result replaces an input column of the same name."""
    result_names = {name.lower() for name in results}
    columns = {
        name: column
        for name, column in inputs.items()
        if name.lower() not in result_names
    } | results
    return df.select(*(column.alias(name) for name, column in columns.items()))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be positive.

    Exploding in two stages keeps the arrays small, even for counts in the billions.
    """
    offset_col = unique_column_name(df, "done")
    copy_col = unique_column_name(df, "copy")
    batches = df.withColumn(
        offset_col,
        F.explode(
            F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_REPEAT_BATCH_SIZE))
        ),
    )
    batch_size = F.least(
        F.col(count_col) - F.col(offset_col), F.lit(_REPEAT_BATCH_SIZE)
    )
    return batches.withColumn(
        copy_col, F.explode(F.sequence(F.lit(1), batch_size))
    ).drop(offset_col, copy_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
