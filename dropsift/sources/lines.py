"""Read lines from text files on any file system, with sort keys that preserve their original order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.sources.location import Location

# Sort keys that order lines by file path, then by position within the file.
READING_ORDER = ("file", "split_start", "line_order")


def read_lines(source: Location) -> DataFrame:
    """Recursively read text files, returning the ``READING_ORDER`` columns followed by ``line_text``."""
    lines = source.spark.read.options(**source.options, recursiveFileLookup=True).text(
        source.require().pattern
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_order"),
        F.col("value").alias("line_text"),
    )
