"""Look up and run queries by name."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dropsift.queries import (
    availability,
    crawls,
    estimates,
    feeds,
    quality,
    relations,
    screening,
    shortlists,
    streams,
    transfers,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    crawls,
    upkeep,
    quality,
    screening,
    shortlists,
    feeds,
    availability,
    relations,
    estimates,
    transfers,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Run a query against the tables in ``data_dir``. ``as_of`` is only valid for queries with a lookback window."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    if as_of and "as_of" not in inspect.signature(queries[name]).parameters:
        raise ValueError(f"The query {name} does not depend on a date")
    return queries[name](spark, data_dir, **({"as_of": as_of} if as_of else {}))
