"""Read and write self-describing exports of a store's tables, as Parquet or pipe-delimited CSV."""

import json
import uuid
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dropsift.concurrency import run_in_parallel
from dropsift.errors import ExportError
from dropsift.sources.location import Location

MANIFEST = "manifest.json"
ROW_GROUP_ROWS = 100_000

# Nulls are written as empty fields and empty strings as "". Whitespace is preserved.
_CSV_DIALECT = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Spark's default formats truncate to milliseconds, but ordering checks requires microsecond precision.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

WRITE_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.block.row.count.limit": ROW_GROUP_ROWS},
    # Values may contain newlines, so the files are not splittable. Cap their size to keep restores parallel.
    "csv": _CSV_DIALECT | {"maxRecordsPerFile": 2_000_000},
}


class ExportedTable(NamedTuple):
    rows: DataFrame
    comment: str | None


class Export(NamedTuple):
    """A store's tables, and the sequence counters its streams use to resume numbering entries."""

    tables: Mapping[str, ExportedTable]
    counters: Mapping[str, int]


def write_export(export: Export, target: Location, file_format: str) -> None:
    """Write each table to its own folder, then commit the export by writing the manifest."""
    if file_format not in WRITE_OPTIONS:
        raise ValueError(
            f"The format is one of {', '.join(WRITE_OPTIONS)}, not {file_format!r}"
        )
    if (target / MANIFEST).exists():
        raise ExportError(f"{target} holds an export already")

    def write_table(name: str) -> dict:
        (df, comment), folder = export.tables[name], target.new_child(name)
        df.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(
            folder.path
        )
        return {
            "name": name,
            "format": file_format,
            "folder": folder.name,
            "bytes": folder.data_size(),
            "comment": comment,
            "schema": df.schema.jsonValue(),
        }

    entries = run_in_parallel(
        target.spark, *(partial(write_table, name) for name in export.tables)
    )
    if not (target / MANIFEST).publish_text(
        json.dumps({"tables": entries, "counters": export.counters}, indent=2)
    ):
        raise ExportError(f"Another job exported to {target} at the same time")


def read_export(source: Location) -> Export:
    """Validate that an export is complete and read its tables with their original schemas."""
    if not (source.require() / MANIFEST).exists():
        raise ExportError(f"{source} is not a complete export: it has no {MANIFEST}")
    manifest = json.loads((source / MANIFEST).read_text())
    tables = {}
    for entry in manifest["tables"]:
        folder = source / entry["folder"]
        if not folder.exists() or folder.data_size() != entry["bytes"]:
            raise ExportError(
                f"{source} is not a complete export: files of {entry['name']} are missing or changed"
            )
        reader = source.spark.read.format(entry["format"]).schema(
            StructType.fromJson(entry["schema"])
        )
        if entry["format"] == "csv":
            # Spark also reads quoted empty strings as null unless nullValue is a sentinel absent from the data.
            reader = reader.options(
                **_CSV_DIALECT,
                multiLine=True,
                mode="FAILFAST",
                nullValue=uuid.uuid4().hex,
            )
        tables[entry["name"]] = ExportedTable(
            reader.load(folder.pattern), entry.get("comment")
        )
    return Export(tables, manifest.get("counters", {}))
