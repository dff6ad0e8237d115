"""Test the shortlist, the jobs that publish it and the listing filters."""

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from dropsift.operators import feeds, shortlist
from dropsift.plans import shortlists, sql_access, upkeep
from dropsift.plans.namespaces import create_domains
from tests.builders import collect_column, make_table_df, collect_rows, save

SHORTLISTED_VALUES = {"valid": True, "page_rank": Decimal(1), "censored": False}

DOMAINS = [
    *(
        {**SHORTLISTED_VALUES, "name": name}
        for name in [
            "a.com",
            "a.net",
            "a.org",
            "a.io",
            "a.COM",
            "a.com.",
            "a.com\n",
            ".com",
        ]
    ),
    {**SHORTLISTED_VALUES, "name": "unavailable.com", "available": False},
    {**SHORTLISTED_VALUES, "name": "zero.com", "page_rank": Decimal(0)},
    {**SHORTLISTED_VALUES, "name": "taken.com", "valid": False},
    {**SHORTLISTED_VALUES, "name": "rude.com", "censored": True},
    *(
        {**SHORTLISTED_VALUES, "name": f"no-{column}.com", column: None}
        for column in SHORTLISTED_VALUES
    ),
]
SHORTLISTED_NAMES = [".com", "a.com", "a.net", "a.org", "unavailable.com"]


@pytest.fixture
def store(spark, tmp_path, store_path):
    return create_domains(
        spark, store_path, adopt=save(tmp_path, "dev_domains", DOMAINS)
    )


def test_valid_domains_accepts_any_allowed_tld_and_excludes_nulls(
    spark, store, store_path
):
    assert (
        collect_column(shortlists.valid_domains(spark, store_path), "name")
        == SHORTLISTED_NAMES
    )
    assert store.version() == 1


def test_view_reflects_table_updates(spark, tmp_path, store, store_path):
    assert collect_rows(
        sql_access.query_views(spark, store_path, "SELECT * FROM valid_domains")
    ) == [(n,) for n in SHORTLISTED_NAMES]
    edits = [
        {"name": "a.com"},
        {"name": "taken.com", "valid": True, "page_rank": 0.0005, "censored": False},
    ]
    upkeep.update_domains(spark, store_path, save(tmp_path, "domain_edits", edits))
    assert set(collect_column(spark.table("valid_domains"), "name")) ^ set(
        SHORTLISTED_NAMES
    ) == {"a.com", "taken.com"}


def test_catalog_exposes_latest_published_snapshot(spark, tmp_path, store_path):
    create_domains(spark, store_path)
    sql_access.publish_to_catalog(spark, store_path)
    assert spark.table("dev.valid_domains").isEmpty()

    upkeep.upsert_domains(
        spark,
        store_path,
        save(tmp_path, "domain_scans", [{"name": "a.com"}, {"name": "b.com"}]),
    )
    edits_path = save(
        tmp_path,
        "domain_edits",
        [{**SHORTLISTED_VALUES, "name": "a.com", "page_rank": 1}],
    )
    upkeep.update_domains(spark, store_path, edits_path)
    sql_access.publish_to_catalog(spark, store_path)
    assert collect_rows(spark.table("dev.valid_domains")) == [("a.com",)]
    assert collect_rows(
        spark.sql("SELECT name FROM dev.domains WHERE name = ?", args=["b.com"])
    ) == [("b.com",)]
    assert all(
        column.description for column in spark.catalog.listColumns("dev.domains")
    )

    upkeep.promote_to_prod(spark, store_path)
    sql_access.publish_to_catalog(spark, store_path, namespace="prod")
    assert collect_column(spark.table("prod.domains"), "name") == ["a.com", "b.com"]


def test_shortlist_funnel_counts(spark):
    assert collect_rows(
        shortlist.compute_shortlist_funnel(make_table_df(spark, "dev_domains", DOMAINS))
    ) == [
        (1, "valid", 15, 13, 1, 1),
        (2, "ranked", 13, 11, 1, 1),
        (3, "ending", 11, 7, 0, 4),
        (4, "uncensored", 7, 5, 1, 1),
    ]


@pytest.mark.parametrize("places", [2, 1500])
def test_top_domains_break_ties_by_code_point(spark, places):
    names = ["\uff41.com", "🌿.com", "b.com", "B.com"]
    domains_df = make_table_df(
        spark, "dev_domains", [{**SHORTLISTED_VALUES, "name": name} for name in names]
    )
    top_df = shortlist.get_top_domains_per_tld(domains_df, places)
    assert (
        collect_rows(top_df, "place", "name")
        == list(enumerate(sorted(names), start=1))[:places]
    )


def test_tld_siblings(spark):
    domains = [
        {**SHORTLISTED_VALUES, "name": "a.com"},
        {"name": "a.net", "valid": False, "page_rank": 9},
        {"name": ".org"},
    ]
    assert collect_rows(
        shortlist.get_tld_siblings(make_table_df(spark, "dev_domains", domains))
    ) == [
        ("", "absent", "absent", "unknown", 0, None),
        ("a", "free", "taken", "absent", 1, 1),
    ]


def test_nightly_shortlist_is_idempotent(spark, tmp_path, store, store_path):
    scans = [
        {"name": name, "page_rank": 2.0}
        for name in ("new.com", "unchecked.com", "a.org", "bad name.com")
    ]
    checks = [
        {"name": "new.com", "available": True},
        {"name": "a.net", "available": False},
    ]
    input_paths = (
        save(tmp_path, "domain_scans", scans),
        save(tmp_path, "availability_checks", checks),
        save(tmp_path, "blocklist_lines", [{"line_text": "avail"}]),
    )
    for _ in range(2):
        shortlists.nightly_shortlist(spark, store_path, *input_paths)
        assert collect_column(store.read("shortlist"), "name") == [
            ".com",
            "a.com",
            "new.com",
            "no-censored.com",
            "rude.com",
        ]
        assert collect_column(store.read("refused_scans"), "name") == ["bad name.com"]
        assert collect_column(store.read("dev_domains").filter("censored"), "name") == [
            "unavailable.com"
        ]
        assert store.read("dev_domains").count() == len(DOMAINS) + 2


def test_listing_filters(spark):
    as_of = date(2024, 3, 31)
    base_scan = {
        "name": "a b.com",
        "available": True,
        "page_rank": 0.0001,
        "dropped_on": as_of,
    }
    overrides = [
        {},
        *({"dropped_on": as_of - timedelta(days=days)} for days in (30, 31, -1)),
        *({"page_rank": rank} for rank in (0.0, nan, inf)),
        *({column: None} for column in base_scan),
        {"available": False},
        {"name": "a.io"},
    ]
    scans_df = make_table_df(
        spark, "domain_scans", [base_scan | override for override in overrides]
    )
    assert collect_column(
        feeds.filter_listing_facets(scans_df.union(scans_df), as_of), "scan_id"
    ) == [1, 2]
    assert collect_column(
        feeds.filter_listing_facets(scans_df, as_of, 1, [".io"]), "scan_id"
    ) == [len(overrides)]
