"""Tests for validity refresh, removal of taken domains and availability history."""

import io
from decimal import Decimal

import pytest

from dropsift.operators import history
from dropsift.plans import upkeep
from dropsift.plans.namespaces import create_domains
from dropsift.schemas import AVAILABILITY_CHECKS
from tests.builders import at_hour, make_table_df, collect_rows, save

# These URLs are fake, and no test connects to them.
REGISTRIES = {"com": "https://com.example/", ".co.uk": "https://uk.example/v1"}

DOMAINS = [
    {"name": "late", "valid": False, "page_rank": Decimal(1)},
    {"name": "tied", "valid": True, "page_rank": Decimal(2)},
    {"name": "failed", "valid": True},
    {"name": "unchecked", "valid": None, "page_rank": Decimal(-1)},
    {"name": "stale", "valid": False},
]
CHECKS = [
    {"name": "late", "available": True, "checked_at": at_hour(5)},
    {"name": "late", "available": False, "checked_at": at_hour(1)},
    {"name": "late", "available": None, "checked_at": at_hour(9)},
    {"name": "tied", "available": True, "checked_at": at_hour(72)},
    {"name": "tied", "available": False, "checked_at": at_hour(72)},
    {"name": "failed", "available": None, "checked_at": at_hour(96)},
    {"name": "unknown", "available": True, "checked_at": at_hour(0)},
]


@pytest.fixture
def checks(spark, tmp_path, store_path):
    create_domains(spark, store_path, adopt=save(tmp_path, "dev_domains", DOMAINS))
    return save(tmp_path, "availability_checks", CHECKS)


def test_latest_successful_check_sets_valid_flag(spark, store_path, checks):
    refreshed = upkeep.refresh_validity(spark, store_path, checks).read("dev_domains")
    assert [valid for _, valid in collect_rows(refreshed, "id", "valid")] == [
        True,
        False,
        True,
        None,
        False,
    ]


def test_trim_moves_taken_domains_to_removed_table(spark, store_path, checks):
    store = upkeep.trim_domains(spark, store_path, checks)
    remaining_rows = collect_rows(store.read("dev_domains"), "name", "valid")
    assert remaining_rows == [("failed", True), ("late", True), ("unchecked", None)]
    assert collect_rows(store.read("removed_domains"), "name", "checked_at") == [
        ("stale", None),
        ("tied", at_hour(72)),
    ]


def test_keeps_zero_length_periods(spark):
    checks_df = make_table_df(spark, "availability_checks", CHECKS)
    assert collect_rows(
        history.build_availability_periods(checks_df.union(checks_df)).filter(
            "name = 'tied'"
        )
    ) == [
        ("tied", 1, True, at_hour(72), at_hour(72), 1),
        ("tied", 2, False, at_hour(72), None, 1),
    ]


def test_daily_counts_forward_fill_days_without_checks(spark):
    checks_df = make_table_df(
        spark,
        "availability_checks",
        [*CHECKS, {"name": "late", "available": False, "checked_at": at_hour(73)}],
    )
    assert [
        row[1:] for row in collect_rows(history.count_daily_availability(checks_df))
    ] == [(2, 0, 0), (2, 0, 0), (2, 0, 0), (1, 2, 1)]
