"""Read folders with many small files, whose full listing Spark's built-in readers would collect on the driver."""

import math
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsift.sources.location import Location
from dropsift.sources.scratch import materialize

# Approximate read limits per task; whichever is reached first applies.
MAX_FILES_PER_TASK = 10_000
MAX_BYTES_PER_TASK = 2**27

_BATCH_BYTES = 2**23
_FILE_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, modified_ms bigint"


def read_whole_files(source: Location, suffix: str) -> DataFrame:
    """Recursively read the ``path``, ``modificationTime`` and ``content`` of each file with the given suffix.

    Like Spark's built-in readers, this skips empty files and hidden files and folders. File listing also runs on
    the executors, unless the location is only accessible through Hadoop, as with mount tables and ``s3a://``.
    """
    spark, uri = source.spark, source.require().uri
    if source.is_file() or not _executors_can_access(spark, uri):
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        return reader.load(source.pattern).select("path", "modificationTime", "content")

    files = _list_files(spark, uri, suffix)
    file_count, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(file_count / MAX_FILES_PER_TASK),
        math.ceil(total_bytes / MAX_BYTES_PER_TASK),
    )
    return _with_content(files.repartition(num_partitions, "path"), uri).select(
        F.concat(F.lit(uri.rstrip("/")), "path").alias("path"),
        F.timestamp_millis("modified_ms").alias("modificationTime"),
        "content",
    )


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(quote(uri, safe="/:@"))
    return file_system, root.rstrip("/")


def _executors_can_access(spark: SparkSession, uri: str) -> bool:
    def check_access(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, root = _open(uri)
            is_accessible = (
                file_system.get_file_info(root).type == fs.FileType.Directory
            )
        except (OSError, pa.ArrowException):
            is_accessible = False
        return (batch for batch in batches if is_accessible)

    return (
        spark.range(1, numPartitions=1).mapInArrow(check_access, "id bigint").count()
        > 0
    )


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _list_files(spark: SparkSession, uri: str, suffix: str) -> DataFrame:
    """List files breadth-first, distributing each level's folders across tasks. Paths are relative to ``uri``."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = file_system.get_file_info(fs.FileSelector(root + folder))
            for start in range(0, len(entries), MAX_FILES_PER_TASK):
                rows = [
                    {
                        "path": f"{folder}/{entry.base_name}",
                        "is_folder": not entry.is_file,
                        "size": entry.size or 0,
                        "modified_ms": (entry.mtime_ns or 0) // 10**6,
                    }
                    for entry in entries[start : start + MAX_FILES_PER_TASK]
                    if entry.type == fs.FileType.Directory
                    or (entry.size and entry.base_name.endswith(suffix))
                    if not _is_hidden(entry.base_name)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    folder_count = 1
    levels = []
    while folder_count:
        partitioned_folders = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        levels.append(
            materialize(
                partitioned_folders.mapInArrow(list_folders, _FILE_ENTRY_SCHEMA)
            )
        )
        folders = levels[-1].filter("is_folder").select("path")
        folder_count = folders.count()
    return reduce(DataFrame.union, levels).filter(~F.col("is_folder"))


def _with_content(files: DataFrame, uri: str) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with file_system.open_input_file(root + path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    yield batch[files_read - len(contents) : files_read].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(read_contents, f"{_FILE_ENTRY_SCHEMA}, content binary")
