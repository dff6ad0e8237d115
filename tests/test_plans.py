"""Tests for physical plan properties that matter at scale, and for consistent results across session settings."""

import re

import pytest

from dropsift.operators import availability, merge, planning, shortlist
from dropsift.queries.catalog import all_queries, get_reference_sql
from dropsift.queries.common import read_blocklist
from dropsift.sources.inputs import read_table
from dropsift.sources.scratch import cached
from dropsift.sources.store import Transaction
from tests.builders import get_executed_plan, make_domains_df
from tests.comparison import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture
def data_dir(data_root, settings) -> str:
    """Return the path to the small tables, with automatic broadcast joins disabled to simulate large inputs."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return str(data_root / "sf0.001")


def test_shortlist_uses_single_scan_with_predicate_pushdown(spark, data_dir):
    plan = get_executed_plan(QUERIES["valid_domains"](spark, data_dir))
    assert "StringEndsWith(name,.com)" in plan and "GreaterThan(page_rank" in plan
    assert not re.search(r"Exchange|available|\bid\b", plan)


def test_single_name_lookup_is_pushed_down(spark, data_dir):
    assert "EqualTo(name,a.com)" in get_executed_plan(
        merge.lookup_domain(read_table(spark, data_dir, "dev_domains"), "a.com")
    )


def test_small_lookup_uses_broadcast_semi_join(spark, data_root, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    domains = read_table(spark, str(data_root / "sf0.01"), "dev_domains")
    matched_domains = merge.lookup_domains(
        domains, make_domains_df(spark, [domains.first().name])
    )
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", get_executed_plan(matched_domains)
    )


def test_approval_shuffles_each_table_once_and_applies_blocklist_once(spark, data_dir):
    domains = read_table(spark, data_dir, "dev_domains")
    checks = read_table(spark, data_dir, "availability_checks")
    plan = get_executed_plan(
        shortlist.approved_domains(domains, checks, read_blocklist(spark, data_dir))
    )
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("RLIKE") == 1
    assert "partial_max" in plan and "error_text" not in plan


def test_nightly_run_aggregates_the_scans_once(spark, data_dir, monkeypatch):
    plans, original_replace = {}, Transaction.replace

    def record_plan_and_replace(transaction, table, df):
        plans[table] = get_executed_plan(df)
        return original_replace(transaction, table, df)

    monkeypatch.setattr(Transaction, "replace", record_plan_and_replace)
    QUERIES["nightly_shortlist"](spark, data_dir)
    assert len(re.findall(r"FileScan parquet \[scan_id", plans["dev_domains"])) == 1
    assert len(re.findall(r"partial_max\(struct\(scan_id", plans["dev_domains"])) == 1


@pytest.mark.parametrize(
    "name", ["check_title", "check_crawls", "crawl_completeness", "listing_history"]
)
def test_pages_are_parsed_once(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert plan.count("ArrowEvalPython") == plan.count("regexp_replace(html") == 1


def test_materialized_cache_exposes_row_count_to_planner(spark, data_dir):
    checks = availability.filter_answered_checks(
        read_table(spark, data_dir, "availability_checks")
    ).distinct()
    assert planning.get_known_row_count(checks) is None
    with cached(checks):
        assert planning.get_known_row_count(checks) == checks.count()


def test_queue_is_numbered_without_a_global_window(spark, data_dir):
    domains = read_table(spark, data_dir, "dev_domains")
    checks = read_table(spark, data_dir, "availability_checks")
    plan = get_executed_plan(availability.recheck_queue(domains, checks))
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) == {
        "_chunk",
        "_sequence",
    }
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "name",
    "ingest_listings import_json time_to_taken daily_free_stock stream_check_health stream_confirm_scans".split(),
)
def test_result_does_not_depend_on_session_settings(spark, data_dir, settings, name):
    settings(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
    )
