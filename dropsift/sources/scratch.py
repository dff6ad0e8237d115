"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dropsift.errors import DropsiftError
from dropsift.sources.location import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_created_scratch_folders: list[str] = []


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    folder = Location(spark, checkpoint_dir or _ensure_checkpoint_dir(spark)).new_child(
        f"dropsift-{purpose}"
    )
    _created_scratch_folders.append(folder.path)
    return folder


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. Results that were not written elsewhere are lost."""
    while _created_scratch_folders:
        Location(spark, _created_scratch_folders.pop()).remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives the planner the actual size.
    Columns in ``partition_by`` move to the end of the schema, and filters on them benefit from partition pruning.
    """
    folder = new_scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.select().write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise DropsiftError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="dropsift-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
