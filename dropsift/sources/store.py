"""A folder of Parquet tables with atomic multi-table transactions.

Spark cannot update Parquet files in place, so a job writes new folders and then commits by publishing a small version
file that lists the folders of every table. Readers use the latest version file and never see the output of a
failed or running job. Nothing is overwritten or deleted. A store supports only one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dropsift.concurrency import run_in_parallel
from dropsift.errors import MissingInputError, SchemaMismatchError, WriteConflictError
from dropsift.sources.location import Location
from dropsift.sources.views import refresh_views


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a table, whose data is the union of its folders."""

    schema: dict
    comment: str | None
    folders: list[str]


class Snapshot:
    """The tables of a store at one version, plus the ``counters`` that streams use to track progress."""

    def __init__(self, root: Location, version: int):
        manifest = (
            json.loads(_version_file(root, version).read_text()) if version else {}
        )
        self.root = root
        self.version = version
        self.tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.counters: dict[str, int] = manifest.get("counters", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        return self._scan(table, self._table(table).folders)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._table(table).schema)

    def folders(self, table: str) -> list[str]:
        """Return the URIs of a table's data folders, for use with any Parquet reader."""
        return [self._locate(folder).uri for folder in self._table(table).folders]

    def _table(self, table: str) -> StoredTable:
        if table not in self.tables:
            raise MissingInputError(f"The store at {self.root} has no table {table}")
        return self.tables[table]

    def _locate(self, folder: str) -> Location:
        return (
            Location(self.root.spark, folder) if ":" in folder else self.root / folder
        )

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        spark = self.root.spark
        schema = self.schema(table)
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(
            *(self._locate(folder).pattern for folder in folders)
        )


class Transaction(Snapshot):
    """Pending changes to a store, visible to this object's ``read`` immediately and to other readers after commit."""

    def create(
        self, table: str, schema: StructType, comment: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", table):
            raise ValueError(
                f"Table names hold lower-case letters, digits and underscores, unlike {table!r}"
            )
        self.tables.setdefault(
            table, StoredTable(schema.toNullable().jsonValue(), comment, [])
        )

    def attach(self, table: str, path: str) -> None:
        """Point a table at existing Parquet files, which are never copied or modified."""
        self._set_folders(table, [Location(self.root.spark, path).require().uri])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the contents of a table and return the rows read back from storage."""
        self._set_folders(table, [self._write(table, df)])
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them in parallel."""
        run_in_parallel(
            self.root.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the appended rows read back from storage."""
        folder = self._write(table, df)
        self._set_folders(table, [*self.tables[table].folders, folder])
        return self._scan(table, [folder])

    def _set_folders(self, table: str, folders: list[str]) -> None:
        self.tables[table] = replace(self._table(table), folders=folders)

    def _write(self, table: str, df: DataFrame) -> str:
        self.create(table, df.schema)
        expected = self.schema(table).simpleString()
        actual = df.schema.simpleString()
        if expected != actual:
            raise SchemaMismatchError(
                f"The table {table} holds {expected}, not {actual}"
            )
        folder = (self.root / table).new_child(f"v{self.version + 1}")
        df.write.parquet(folder.path, compression="zstd")
        return f"{table}/{folder.name}"


class Store:
    """A versioned table store at a path, created by its first transaction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        if self.root.is_file():
            raise ValueError(f"A store is a folder, but {path} is a file")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Store":
        """Open the store at a path, raising if it does not exist."""
        store = cls(spark, path)
        if not store.version():
            raise MissingInputError(f"There is no store at {path}")
        return store

    def version(self) -> int:
        """Return the latest version. Versions are contiguous, so exponential search avoids a long directory listing."""

        def is_missing(version: int) -> bool:
            return not _version_file(self.root, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.root, self.version())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the changes made in a ``with`` block as one new version, or discard them if the block raises."""
        transaction = Transaction(self.root, self.version())
        old_tables = dict(transaction.tables)
        old_counters = dict(transaction.counters)
        yield transaction
        if (old_tables, old_counters) == (transaction.tables, transaction.counters):
            return
        table_metadata = {
            name: asdict(table) for name, table in transaction.tables.items()
        }
        manifest = json.dumps(
            {"tables": table_metadata, "counters": transaction.counters}
        )
        if not _version_file(self.root, transaction.version + 1).publish_text(manifest):
            raise WriteConflictError(
                f"Another job changed the store at {self.root}; run this one again"
            )
        changed_tables = {
            name
            for name, table in transaction.tables.items()
            if old_tables.get(name) != table
        }
        refresh_views(self.root, changed_tables, transaction.read)


def _version_file(root: Location, version: int) -> Location:
    return root / "_versions" / f"{version:012d}.json"
