"""Temporary views over stored tables. A view is bound to specific files, so it is recreated after each change."""

import json
from collections.abc import Callable, Container

from pyspark.sql import DataFrame, SparkSession

from dropsift.sources.location import Location

# Session config key for the mapping from each view name to its store URI and table.
_VIEW_REGISTRY_KEY = "spark.dropsift.views"


def register_table_view(
    view: str, store: Location, table: str, read_table: Callable[[str], DataFrame]
) -> None:
    """Create a temporary view of a table and register it to be refreshed when the table changes."""
    read_table(table).createOrReplaceTempView(view)
    store.spark.conf.set(
        _VIEW_REGISTRY_KEY,
        json.dumps(_get_registered_views(store.spark) | {view: [store.uri, table]}),
    )


def refresh_views(
    store: Location,
    changed_tables: Container[str],
    read_table: Callable[[str], DataFrame],
) -> None:
    """Recreate the registered views of the changed tables."""
    for view, (uri, table) in _get_registered_views(store.spark).items():
        if table in changed_tables and uri == store.uri:
            read_table(table).createOrReplaceTempView(view)


def _get_registered_views(spark: SparkSession) -> dict[str, list[str]]:
    return json.loads(spark.conf.get(_VIEW_REGISTRY_KEY, "{}"))
