"""The two domain tables of a store: ``dev`` with all columns, and ``prod`` with the four that buyers use."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dropsift import schemas
from dropsift.operators import merge, quality
from dropsift.operators.records import require_no_violations, to_prod
from dropsift.sources.inputs import require_columns
from dropsift.sources.location import Location
from dropsift.sources.store import Store, Transaction


@dataclass(frozen=True)
class Namespace:
    """A domain table definition, with functions to project dev rows to its schema and find constraint violations."""

    table: str
    comment: str
    schema: StructType
    shape: Callable[[DataFrame], DataFrame]
    violations: Callable[[DataFrame], DataFrame]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema, for using the operators in memory without a store."""
        return spark.createDataFrame([], self.schema)

    def create(self, transaction: Transaction) -> None:
        """Create the table with its comments if it does not exist."""
        transaction.create(self.table, self.schema, self.comment)

    def replace(self, transaction: Transaction, df: DataFrame) -> None:
        """Overwrite the table. Files are sorted by name so that lookups can skip most row groups and pages."""
        self.create(transaction)
        transaction.replace(self.table, df.sortWithinPartitions("name"))

    def upsert(self, transaction: Transaction, domains: DataFrame) -> None:
        """Upsert dev rows by name, replacing matched rows entirely. Input names must be unique."""
        self.create(transaction)
        self.replace(
            transaction, merge.upsert(transaction.read(self.table), self.shape(domains))
        )

    def upsert_written(self, transaction: Transaction, domains: DataFrame) -> None:
        """Like ``upsert``, for rows read directly from files. Avoids shuffling the table if the files are small."""
        self.create(transaction)
        self.replace(
            transaction,
            merge.upsert_few(transaction.read(self.table), self.shape(domains)),
        )

    def update(self, transaction: Transaction, changes: DataFrame) -> None:
        """Update columns of existing rows without inserting new ones. Names in ``changes`` must be unique."""
        self.replace(transaction, merge.update(transaction.read(self.table), changes))

    def enforce(self, df: DataFrame, report: str | None = None) -> None:
        """Raise on constraint violations, first writing them to this table's directory under ``report``, if given."""
        violations = self.violations(df)
        if report:
            report_dir = Location(df.sparkSession, report) / self.table
            violations.write.parquet(report_dir.path)
            violations = df.sparkSession.read.schema(violations.schema).parquet(
                report_dir.pattern
            )
        require_no_violations(violations, f"rows that break the rules of {self.table}")


DEV = Namespace(
    "dev_domains",
    "Every dropped domain that was found, one row per name",
    schemas.DEV_DOMAINS,
    lambda domains: domains.select(*schemas.DEV_DOMAINS.names),
    quality.dev_violations,
)
PROD = Namespace(
    "prod_domains",
    "The dropped domains released to buyers, one row per name",
    schemas.PROD_DOMAINS,
    to_prod,
    quality.prod_violations,
)
NAMESPACES = {"dev": DEV, "prod": PROD}


def get_namespace(name: str) -> Namespace:
    if name not in NAMESPACES:
        raise ValueError(
            f"The namespace is one of {', '.join(NAMESPACES)}, not {name!r}"
        )
    return NAMESPACES[name]


def create_domains(
    spark: SparkSession,
    store: str,
    *,
    namespace: str = "dev",
    adopt: str | None = None,
    unchecked: bool = False,
    report: str | None = None,
) -> Store:
    """Create a store's domain table. This operation is idempotent.

    With ``adopt``, a new table references existing Parquet files, which are never copied or modified. Unless
    ``unchecked``, any name or key violation aborts the commit. ``report`` is a directory for the violating rows.
    """
    target = get_namespace(namespace)
    db = Store(spark, store)
    with db.transaction() as transaction:
        if target.table not in transaction:
            target.create(transaction)
            if adopt:
                transaction.attach(
                    target.table, require_columns(spark, adopt, target.schema).path
                )
            if adopt and not unchecked:
                target.enforce(transaction.read(target.table), report)
    return db


def open_domains(
    spark: SparkSession, store: str, *, namespace: str = "dev"
) -> DataFrame:
    """Read the domain table of an existing store without creating or modifying anything."""
    return Store.open(spark, store).read(get_namespace(namespace).table)


def read_stored_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read any table from a store, such as a job's report."""
    return Store.open(spark, store).read(table)
