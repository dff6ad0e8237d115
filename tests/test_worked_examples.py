"""Test queries on small synthetic datasets against hand-computed results."""

import hashlib
from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest

from dropsift.queries.catalog import all_queries
from tests.builders import at_hour, sort_rows, make_listing_page, collect_rows, save

ONE = Decimal(1)
SHORTLISTED_VALUES = {"valid": True, "page_rank": ONE, "censored": False}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            save(tmp_path, table, rows)
        return collect_rows(all_queries()[query_name](spark, str(tmp_path)))

    return run_query


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def make_checks(*values: tuple) -> list[dict]:
    """Build availability check rows from (check_id, name, available, hour) tuples."""
    return rows(
        "check_id name available checked_at",
        *((*row[:3], at_hour(row[3])) for row in values),
    )


def compute_name_id(name: str) -> str:
    return str(int.from_bytes(hashlib.md5(name.encode()).digest()[:8]))


SCREENING_TABLES = {
    "dev_domains": [
        SHORTLISTED_VALUES | {"name": "kept.com"},
        SHORTLISTED_VALUES | {"name": "freed.net", "valid": False},
        SHORTLISTED_VALUES | {"name": "cleared.org", "censored": True},
        SHORTLISTED_VALUES | {"name": "taken.com"},
        SHORTLISTED_VALUES | {"name": "tied.com"},
        SHORTLISTED_VALUES | {"name": "cRUDE.com"},
        SHORTLISTED_VALUES | {"name": "unknown.com", "valid": None, "censored": None},
        SHORTLISTED_VALUES | {"name": "zero.com", "page_rank": Decimal(0)},
        SHORTLISTED_VALUES | {"name": "unranked.com", "page_rank": None},
        SHORTLISTED_VALUES | {"name": "upper.COM"},
    ],
    "availability_checks": make_checks(
        (1, "freed.net", True, 5),
        (2, "freed.net", False, 4),
        (3, "freed.net", None, 6),
        (4, "taken.com", False, 1),
        (6, "tied.com", False, 1),
        (5, "tied.com", True, 1),
        (7, "Kept.com", False, 1),
    ),
    "blocklist_lines": rows("line_text", (" Rude ",), ("org",), ("",), ("k.pt",)),
}


def test_approved_domains(run):
    assert run("approved_domains", **SCREENING_TABLES) == [
        ("cleared.org", ONE),
        ("freed.net", ONE),
        ("kept.com", ONE),
    ]


def test_shortlist_changes(run):
    assert run("shortlist_changes", **SCREENING_TABLES) == [
        ("cRUDE.com", "removed", False, True),
        ("cleared.org", "added", False, True),
        ("freed.net", "added", True, False),
        ("taken.com", "removed", True, False),
        ("tied.com", "removed", True, False),
    ]


def test_audit_stored_flags(run):
    assert run("audit_stored_flags", **SCREENING_TABLES) == [
        ("censored", None, False, 1),
        ("censored", False, False, 7),
        ("censored", False, True, 1),
        ("censored", True, False, 1),
        ("valid", None, None, 1),
        ("valid", False, True, 1),
        ("valid", True, False, 2),
        ("valid", True, True, 6),
    ]


def test_upsert_prod(run):
    prod_rows = rows(
        "name id valid page_rank",
        ("a", "old", True, ONE),
        ("b", None, False, ONE),
        ("c", "", True, None),
    )
    scans = rows(
        "scan_id name available page_rank",
        (2, "a", False, -2.0005),
        (1, "a", True, 9.0),
        (3, "a", True, nan),
        (4, "b", True, 1e15),
        (5, "A", True, None),
        (5, "A", True, None),
        (6, "a b", True, 1.0),
        (7, None, True, 1.0),
    )
    assert run("upsert_prod", prod_domains=prod_rows, domain_scans=scans) == sort_rows(
        [
            (compute_name_id("a"), "a", None, Decimal("-2.001")),
            (compute_name_id("A"), "A", None, None),
            (None, "b", False, ONE),
            ("", "c", True, None),
        ]
    )


def test_ingest_listings_prod(run):
    pages = rows(
        "capture_id crawl_id html",
        (1, 1, make_listing_page(["a.com", "b&amp;c.com"])),
        (2, 1, make_listing_page(["a.com"], title="Only the first title counts")),
        (3, 2, make_listing_page(["lost.com"])),
        (4, 2, make_listing_page(["with space.com"])),
        (5, 3, make_listing_page(["lost.com"], title="Other")),
        (6, 4, make_listing_page(["lost.com"], pager=["65536"])),
        (7, 5, make_listing_page(["kept.com"])),
        (8, 5, None),
    )
    prod_rows = rows(
        "name id valid page_rank",
        ("a.com", "old", True, ONE),
        ("kept.com", "k", True, ONE),
    )
    assert run(
        "ingest_listings_prod", listing_pages=pages, prod_domains=prod_rows
    ) == sort_rows(
        [
            *(
                (compute_name_id(name), name, None, None)
                for name in ("a.com", "b&amp;c.com")
            ),
            ("k", "kept.com", True, ONE),
        ]
    )


def test_lookup_domains(run):
    dev_rows = [
        SHORTLISTED_VALUES | {"id": 2**64 - 1, "name": "a.com"},
        {"name": "unwanted.com"},
    ]
    edits = rows(
        "name valid",
        ("a.com", False),
        ("a.com", None),
        ("A.com", True),
        ("%", True),
        (None, True),
    )
    assert run("lookup_domains", dev_domains=dev_rows, domain_edits=edits) == [
        ("%", False, None, None, None, None, None),
        ("A.com", False, None, None, None, None, None),
        ("a.com", True, "18446744073709551615", None, True, ONE, False),
    ]


def test_feed_accuracy(run):
    checks = make_checks(
        (1, "a", True, 1),
        (3, "a", False, 3),
        (2, "a", True, 3),
        (4, "a", None, 4),
        (5, "b", True, 9),
    )
    scans = rows(
        "scan_id feed name available scanned_at",
        (1, "x", "a", True, at_hour(0)),
        (2, "x", "a", True, at_hour(1)),
        (3, "x", "a", True, at_hour(3)),
        (3, "x", "a", True, at_hour(3)),
        (4, "x", "a", False, at_hour(900)),
        (5, "x", "a", False, at_hour(2)),
        (6, "y", "b", True, at_hour(8)),
        (7, "z", "a", None, at_hour(5)),
        (8, "z", None, True, at_hour(5)),
    )
    result = run("feed_accuracy", domain_scans=scans, availability_checks=checks)
    assert result == [("x", 5, 4, 2, 1, 0.5), ("y", 1, 0, 0, 0, None)]


def test_facet_counts(run):
    scans = rows(
        "scan_id name available page_rank dropped_on",
        (2, "a.com", True, 1.0, date(2024, 3, 1)),
        (1, "a.com", False, 0.0, None),
        (3, "b.com", None, inf, date(2024, 3, 31)),
        (4, "c.COM", True, 1.0, date(2024, 2, 29)),
        (5, None, True, 1.0, None),
    )
    counts = {
        " ".join(facets): count
        for *facets, count in run("facet_counts", domain_scans=scans)
    }
    assert sum(counts.values()) == 16 * 3 and len(counts) == 16 * 3 - 2 - 6
    assert {
        facets: count
        for facets, count in counts.items()
        if count > 1 or "all" not in facets
    } == {
        "all all all all": 3,
        **dict.fromkeys([".com all all all", "all all all yes", ".com all all yes"], 2),
        **dict.fromkeys(["all yes all all", "all all yes all", "all yes yes all"], 2),
        **dict.fromkeys(
            [".com yes yes yes", ".com unknown no yes", "other yes yes no"], 1
        ),
    }


def test_time_to_taken(run):
    ranks = dict.fromkeys(["a.com", "c.com", "f.org"], ONE)
    ranks |= {"b.com": Decimal("1.999"), "d.io": Decimal("-0.5"), "e.net": None}
    checks = make_checks(
        *(
            (1, "a.com", False, 0),
            (2, "a.com", True, 1),
            (3, "a.com", False, 2.5),
            (4, "a.com", False, 9),
        ),
        *((5, "b.com", True, 0), (6, "b.com", True, 3), (7, "b.com", False, 4)),
        *((8, "c.com", True, 1), (9, "c.com", False, 1)),
        *(
            (10, "d.io", True, 0),
            (11, "d.io", False, 7),
            (12, "e.net", True, 0),
            (13, "f.org", False, 0),
        ),
    )
    assert run(
        "time_to_taken",
        dev_domains=rows("name page_rank", *ranks.items()),
        availability_checks=checks,
    ) == [
        (".com", 1, 3, 2, 2.75),
        (".net", None, 1, 0, None),
        ("other", -1, 1, 1, 7.0),
    ]


def test_provider_outages(run):
    outcomes_by_provider = {"kite": "xxxx.xxxxx.", "wren": ".xxxxxx", None: "xxx"}
    checks = [
        {
            "name": "a",
            "provider": provider,
            "checked_at": at_hour(hour),
            "available": None if outcome == "x" else True,
        }
        for provider, outcomes in outcomes_by_provider.items()
        for hour, outcome in enumerate(outcomes)
    ]
    duplicate_check = checks[0] | {"check_id": 1}
    result = run("provider_outages", availability_checks=[*checks, duplicate_check])
    assert result == [
        ("kite", at_hour(5), at_hour(9), 5),
        ("wren", at_hour(1), at_hour(6), 6),
    ]


def test_listing_history(run):
    pages = rows(
        "capture_id crawl_id captured_at html",
        (1, 1, at_hour(5), make_listing_page(["a", "a", "b c"])),
        (1, 1, at_hour(5), make_listing_page(["a", "a", "b c"])),
        (2, 1, at_hour(7), make_listing_page(["a"], title="Other")),
        (3, 2, at_hour(2), make_listing_page(["a", "A"])),
        (4, 3, at_hour(9), None),
    )
    assert run(
        "listing_history",
        listing_pages=pages,
        dev_domains=[{"name": "a"}, {"name": "unlisted"}],
    ) == [
        ("A", at_hour(2), at_hour(2), 1, 1, False),
        ("a", at_hour(2), at_hour(7), 2, 4, True),
        ("b c", at_hour(5), at_hour(5), 1, 1, False),
    ]


def test_reconcile_dev_prod(run):
    dev_rows = rows(
        "name id valid page_rank",
        ("same", 1),
        ("id", 2, True, ONE),
        ("flags", 3, None, ONE),
        ("dev", 4),
    )
    prod_rows = rows(
        "name id valid page_rank",
        ("same", "1"),
        ("id", "02", True, ONE),
        ("flags", "3", False),
        ("Dev", "4"),
    )
    assert run("reconcile_dev_prod", dev_domains=dev_rows, prod_domains=prod_rows) == [
        ("Dev", "prod_only", None, None, None),
        ("dev", "dev_only", None, None, None),
        ("flags", "changed", False, True, True),
        ("id", "changed", True, False, False),
    ]


def test_enrich_shortlist(run):
    dev_rows = [
        SHORTLISTED_VALUES | {"name": "é🌿.com"},
        SHORTLISTED_VALUES | {"name": "bare.net"},
        SHORTLISTED_VALUES | {"name": "x.com", "censored": None},
    ]
    details = rows(
        "detail_id name updated_at domain_status domain_language whois_birth backlink_count traffic_rank",
        (9, "é🌿.com", at_hour(1), "older", "en", 1999, 5, 5),
        (3, "é🌿.com", at_hour(2), "newest", "EN", None, -1, 7),
        (2, "é🌿.com", at_hour(2), "tied", "de", 2000, 6, 6),
        (4, "x.com", at_hour(2), "unlisted", "de", 2000, 6, 6),
    )
    assert run("enrich_shortlist", dev_domains=dev_rows, domain_details=details) == [
        ("bare.net", ONE, 8, None, None, None, None, None, None),
        ("é🌿.com", ONE, 6, at_hour(2), "newest", "EN", None, -1, 7),
    ]


def test_backlink_profile(run):
    links = rows(
        "source_name target_name nofollow seen_on",
        ("rude", "a", True, date(2024, 1, 1)),
        ("rude", "a", None, date(2024, 1, 2)),
        ("outside", "a", True, date(2024, 1, 3)),
        ("a", "a", False, date(2024, 2, 1)),
        ("a", None, False, date(2024, 2, 1)),
        ("a", "Rude", False, date(2024, 2, 1)),
    )
    result = run(
        "backlink_profile",
        dev_domains=rows("name censored", ("a", None), ("rude", True)),
        backlinks=links,
    )
    assert result == [("a", 2, 1, 1, date(2024, 1, 3)), ("rude", 0, 0, 0, None)]


def test_stream_check_health(run):
    checks = rows(
        "check_id name provider available checked_at received_at latency_ms",
        (1, "a", "kite", True, at_hour(0), at_hour(1), 10),
        (1, "a", "kite", True, at_hour(0), at_hour(1), 10),
        (2, "a", "kite", None, at_hour(0.99), at_hour(2), 15),
        (3, "a", "kite", False, at_hour(0.5), at_hour(0.5), None),
        (4, "a", None, None, at_hour(1), at_hour(1), None),
    )
    result = run("stream_check_health", availability_checks=checks)
    assert result == [
        (at_hour(0), "kite", 3, 1, 1, 12.5),
        (at_hour(1), None, 1, 1, 0, None),
    ]
