"""Read listing pages that a crawler saved as one HTML file per capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsift.schemas import LISTING_PAGES
from dropsift.sources.folders import read_whole_files
from dropsift.sources.location import Location

# Maps each column to the label that precedes its value in a file path, e.g. ``crawl-12/page-3_capture-4711.html``.
_PATH_LABELS = {"capture_id": "capture", "crawl_id": "crawl", "page_no": "page"}


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.html`` file under a folder as one capture, with its full content and modification time.

    The job fails if a file path is missing the capture id, crawl id or page number.
    """
    files = read_whole_files(Location(spark, folder), ".html")
    path_columns = []
    for column, label in _PATH_LABELS.items():
        digits = F.regexp_extract("path", rf".*[/_]{label}[-=](-?[0-9]+)[/_.]", 1)
        missing_error = F.raise_error(
            F.concat(F.lit(f"There is no {label} number in the path "), "path")
        )
        path_columns.append(
            F.coalesce(
                digits.try_cast(LISTING_PAGES[column].dataType), missing_error
            ).alias(column)
        )
    captured_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
    )
    return files.select(
        *path_columns,
        captured_at.alias("captured_at"),
        F.col("content").cast("string").alias("html"),
    )
