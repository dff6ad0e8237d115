"""Readers for input files. Each uses an explicit schema and fails fast if the input is missing."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dropsift import schemas
from dropsift.errors import SchemaMismatchError
from dropsift.sources.location import Location


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder. Partition columns outside the schema are kept to allow partition pruning."""
    return spark.read.schema(schema).parquet(
        require_columns(spark, path, schema).pattern
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, with at most ``max_files`` per micro-batch."""
    source = require_columns(spark, path, schema)
    pattern = source.pattern
    if source.is_file():
        # The file stream source accepts folders and glob patterns, but not a literal file path.
        folder, separator, file_name = pattern.rpartition("/")
        pattern = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(pattern)


def read_blocklist_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a blocklist's ``line_text`` from a text file with one term per line or from a ``.parquet`` table."""
    if str(path).rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, schemas.BLOCKLIST_LINES).select("line_text")
    return spark.read.text(Location(spark, path).require().pattern).toDF("line_text")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    source = Location(spark, table_path(data_dir, table)).require()
    return spark.read.schema(schemas.BY_TABLE[table]).parquet(source.pattern)


def require_columns(spark: SparkSession, path: str, schema: StructType) -> Location:
    """Validate that Parquet data has the schema's columns and return its location. Only one file is inspected.

    Spark reads missing columns as nulls, so a job given the wrong folder would otherwise silently store nulls.
    """
    source = Location(spark, path).require()
    try:
        actual_columns = {
            column.lower() for column in spark.read.parquet(source.pattern).columns
        }
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return source
    if missing_columns := [
        column for column in schema.names if column not in actual_columns
    ]:
        raise SchemaMismatchError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return source
