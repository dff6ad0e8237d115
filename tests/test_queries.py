"""Tests comparing every query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dropsift.queries.catalog import all_queries, get_reference_sql
from dropsift.schemas import BY_TABLE
from tests.builders import save
from tests.comparison import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def row_counts(request, spark, data_root, tmp_path_factory, tables):
    """Run selected queries concurrently, check them against any reference SQL, and yield row count futures by name."""
    data_dir = (
        data_root / "sf0.01" if tables == "sample" else tmp_path_factory.mktemp(tables)
    )
    if tables == "odd":
        write_edge_case_tables(data_dir, seed=1)
    elif tables == "empty":
        for table in BY_TABLE:
            save(data_dir, table, [])

    def run_query(name: str) -> int:
        result = QUERIES[name](spark, str(data_dir))
        sql = get_reference_sql(QUERIES[name])
        return (
            assert_matches_sql(result, sql, data_dir) if sql else len(result.collect())
        )

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query(row_counts, tables, name):
    row_count = row_counts[name].result()
    has_sql = get_reference_sql(QUERIES[name]) is not None
    if tables == "sample" or not has_sql:
        assert (row_count == 0) == (tables == "empty")
