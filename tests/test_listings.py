"""Tests for validating and ingesting captured listing pages."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from dropsift.errors import InvalidDataError, MissingInputError
from dropsift.operators import listings
from dropsift.plans import crawls
from dropsift.plans.namespaces import create_domains
from dropsift.schemas import LISTING_PAGES
from dropsift.sources.folders import read_whole_files
from dropsift.sources.inputs import read_parquet
from dropsift.sources.location import Location
from dropsift.sources.page_files import scan_pages
from dropsift.sources.store import Store
from tests.builders import (
    at_hour,
    collect_column,
    make_table_df,
    make_listing_page,
    make_domains_df,
    collect_rows,
    save,
    get_shuffle_row_counts,
    make_df,
)

CAPTURES = [
    {
        "capture_id": 1,
        "crawl_id": 1,
        "page_no": 1,
        "html": make_listing_page(["a.com", "B.com", "a.com"]),
    },
    {
        "capture_id": 2,
        "crawl_id": 1,
        "page_no": 2,
        "html": make_listing_page(["", "c.com\t"], title="Other", pager=[]),
    },
    {
        "capture_id": 2,
        "crawl_id": 1,
        "page_no": 2,
        "html": make_listing_page(["", "c.com\t"], title="Other", pager=[]),
    },
    {
        "capture_id": 3,
        "crawl_id": 2,
        "html": make_listing_page(["title.com"], title="Other", pager=["Next"]),
    },
    {"capture_id": 4, "crawl_id": 3, "html": make_listing_page(["beside-null.com"])},
    {"capture_id": 5, "crawl_id": 3, "html": None},
    {
        "capture_id": 6,
        "crawl_id": 4,
        "html": make_listing_page(["beside-space.com", "a b.com"]),
    },
    {"capture_id": 7, "crawl_id": 5, "html": make_listing_page(None)},
]


def parse(spark, captures):
    return listings.parse_captures(make_table_df(spark, "listing_pages", captures))


def test_last_page_is_highest_valid_page_number(spark):
    pagers = [
        ["Previous", "1", "2", "…", "17", "Next"],
        ["+7", "007", " 9", "-1", "65536", "1,000", "9\n", "٩", "9" * 30],
        ["65535", "0" * 40 + "8"],
        ["Next"],
    ]
    captures = [
        {"crawl_id": n, "html": make_listing_page([], pager=pager)}
        for n, pager in enumerate(pagers)
    ]
    assert collect_rows(listings.get_last_page(parse(spark, captures))) == [
        (0, 17, 0),
        (1, 7, 0),
        (2, 65535, 0),
        (3, None, 1),
    ]


def test_failed_crawls_report_all_failed_checks(spark):
    assert collect_rows(listings.failed_crawls(parse(spark, CAPTURES))) == [
        (2, "wrong_title, no_page_number"),
        (3, "no_listing_table"),
        (4, "space_in_name"),
        (5, "no_listing_table"),
    ]


def test_concat_listings_deduplicates_captures_but_not_names(spark):
    assert collect_rows(
        listings.concat_listings(parse(spark, CAPTURES[:3])), "seq", "name"
    ) == list(enumerate(["a.com", "B.com", "a.com", "", "c.com\t"], start=1))


def test_crawl_completeness(spark):
    page = make_listing_page([], pager=["5"])
    page_numbers = {1: [1, 2, 2, 4, 9, 0, -3, 70000], 2: [1, 2, 3, 4, 5], 3: [2]}
    captures = [
        {"crawl_id": crawl_id, "page_no": n, "html": page}
        for crawl_id in page_numbers
        for n in page_numbers[crawl_id]
    ]
    captures += [
        {"crawl_id": 1, "page_no": 3},
        {"crawl_id": 4},
        {"crawl_id": 5, "html": make_listing_page([], pager=["0"])},
    ]
    assert collect_rows(listings.crawl_completeness(parse(spark, captures))) == [
        (1, 5, 7, 1, 2, 3),
        (2, 5, 5, 0, 0, None),
        (3, 5, 1, 0, 4, 1),
        (4, None, 0, 0, None, None),
        (5, 0, 1, 0, 0, None),
    ]


def test_rank_backfill_uses_latest_valid_rank(spark):
    captures = [
        {
            "captured_at": at_hour(2),
            "html": make_listing_page(
                ["a", "a", "a", "b"], ranks=["1", "2.25", "n/a", "2,5"]
            ),
        },
        {
            "captured_at": at_hour(1),
            "html": make_listing_page(
                ["a", "b", "c", "c"], ranks=["3", "4", "0.1234", "-1"]
            ),
        },
    ]
    ranks = listings.find_rank_backfills(
        parse(spark, captures), make_domains_df(spark, ["a", "b", "c"])
    )
    assert collect_rows(ranks) == [("a", Decimal("2.25"), 1), ("b", 4, 2)]


def test_ingest_skips_failed_crawls_and_upserts_full_rows(spark, tmp_path, store_path):
    existing_rows = [
        {"name": name, "valid": True, "page_rank": Decimal(3), "censored": False}
        for name in ("a.com", "b.com")
    ]
    create_domains(
        spark, store_path, adopt=save(tmp_path, "dev_domains", existing_rows)
    )
    pages_path = save(tmp_path, "listing_pages", CAPTURES)
    for _ in range(2):
        store = crawls.ingest_listings(spark, store_path, pages_path)
        assert collect_rows(store.read("dev_domains").drop("id")) == [
            ("", True, None, None, None),
            ("B.com", True, None, None, None),
            ("a.com", True, None, None, None),
            ("b.com", None, True, 3, False),
            ("c.com\t", True, None, None, None),
        ]
        assert collect_column(store.read("failed_crawls"), "crawl_id") == [2, 3, 4, 5]


def test_strict_ingest_commits_nothing_on_failure(spark, tmp_path, store_path):
    with pytest.raises(InvalidDataError, match="crawls that fail"):
        crawls.ingest_listings(
            spark, store_path, save(tmp_path, "listing_pages", CAPTURES), strict=True
        )
    assert Store(spark, store_path).version() == 0


def test_ingest_fails_fast_on_invalid_arguments(spark, tmp_path, store_path):
    pages_path = save(tmp_path, "listing_pages", CAPTURES)
    with pytest.raises(ValueError, match="namespace"):
        crawls.ingest_listings(spark, store_path, pages_path, namespace="staging")
    with pytest.raises(MissingInputError):
        crawls.ingest_listings(spark, store_path, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError, match="is a file"):
        crawls.ingest_listings(spark, f"{pages_path}/part-0000.parquet", pages_path)
    assert not (tmp_path / "store").exists()


def test_quarantine_rejects_only_invalid_pages_and_names(spark, tmp_path, store_path):
    store = crawls.ingest_listings_quarantine(
        spark, store_path, save(tmp_path, "listing_pages", CAPTURES)
    )
    assert collect_column(store.read("dev_domains"), "name") == [
        "B.com",
        "a.com",
        "beside-null.com",
        "beside-space.com",
    ]
    assert collect_rows(store.read("set_aside_captures"), "capture_id", "reason") == [
        (2, "wrong_title"),
        (3, "wrong_title"),
        (5, "no_html"),
        (7, "no_listing_table"),
    ]
    assert collect_rows(store.read("set_aside_names")) == [(6, "a b.com")]


def test_extraction_reports_captures_without_a_table(spark, tmp_path, store_path):
    store = crawls.extract_domain_links(
        spark, store_path, save(tmp_path, "listing_pages", CAPTURES)
    )
    assert collect_column(store.read("captures_without_listing"), "capture_id") == [
        5,
        7,
    ]
    assert store.read("domain_links").count() == 9


def test_backfill_updates_only_missing_ranks(spark, tmp_path, store_path):
    existing_rows = [
        {"name": "a.com", "valid": True},
        {"name": "B.com", "page_rank": Decimal(0)},
        {"name": "z.com"},
    ]
    create_domains(
        spark, store_path, adopt=save(tmp_path, "dev_domains", existing_rows)
    )
    store = crawls.backfill_listing_ranks(
        spark, store_path, save(tmp_path, "listing_pages", CAPTURES)
    )
    assert collect_rows(store.read("dev_domains")) == [
        (1, "a.com", None, True, Decimal("1.5"), None),
        (2, "B.com", None, None, 0, None),
        (3, "z.com", None, None, None, None),
    ]


def test_page_file_scan_preserves_content_and_metadata(spark, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    html = "\ufeff<p>grüße\r\n\n 🌿\n"
    (tmp_path / "saved" / "crawl-12").mkdir(parents=True)
    page_file = tmp_path / "saved" / "crawl-12" / "page-3_capture-10000000000.html"
    page_file.write_bytes(html.encode())
    os.utime(page_file, (86400, 86400))
    (tmp_path / "saved" / "notes.txt").write_text("not a page")
    crawls.scan_page_files(spark, str(tmp_path / "saved"), str(tmp_path / "table"))
    assert collect_rows(
        read_parquet(spark, str(tmp_path / "table"), LISTING_PAGES)
    ) == [(10000000000, 12, 3, datetime(1970, 1, 2), html)]


def test_page_file_scan_fails_without_ids_in_path(spark, tmp_path):
    (tmp_path / "index.html").write_text("<p>")
    with pytest.raises(Exception, match="no capture number"):
        crawls.scan_page_files(spark, str(tmp_path), str(tmp_path / "table"))


def test_distributed_file_listing_matches_binary_file_source(spark, tmp_path):
    root = tmp_path / "saved [ü] 100%41 #?" / "crawl-7"
    subdirs = [
        "",
        "a b",
        "a b/deep/er",
        "x.html",
        "_day=1",
        "_temporary",
        ".hidden",
        "y._COPYING_",
        *range(40),
    ]
    for capture_id, subdir in enumerate(subdirs):
        (root / str(subdir)).mkdir(parents=True, exist_ok=True)
        # The invalid UTF-8 byte is synthetic test data.
        (root / str(subdir) / f"page-1_capture-{capture_id}.html").write_bytes(
            b"<p>\xff\r\n" * (capture_id + 1)
        )
    (root / "page-2_capture-100.html").write_bytes(b"long " * 2**21)
    (root / "page-2_capture-101.html").touch()
    (root / "_page-2_capture-102.html").write_text("<p>")
    (root / "empty").mkdir()
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    columns = ["path", "modificationTime", "md5(content)"]
    expected = collect_rows(
        reader.load(Location(spark, root).pattern).selectExpr(*columns)
    )
    assert (
        collect_rows(
            read_whole_files(Location(spark, root), ".html").selectExpr(*columns)
        )
        == expected
    )
    pages = scan_pages(spark, str(root))
    assert collect_column(pages, "capture_id") == [*range(5), *range(8, 48), 100]
    assert not [path for path in pages.inputFiles() if path.endswith(".html")]


def test_page_file_scan_supports_hadoop_only_filesystems(spark, tmp_path):
    (tmp_path / "crawl-1_page-2_capture-3.html").write_text("<p>")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_key = "fs.viewfs.mounttable.pages.link./saved"
    hadoop_conf.set(mount_key, tmp_path.as_uri())
    try:
        assert collect_rows(
            scan_pages(spark, "viewfs://pages/saved").drop("captured_at")
        ) == [(3, 1, 2, "<p>")]
    finally:
        hadoop_conf.unset(mount_key)


def history_of(spark, captures, existing_names=()):
    schema = "capture_id bigint, crawl_id bigint, captured_at timestamp_ntz, names array<string>"
    return listings.listing_history(
        make_df(spark, schema, captures), make_domains_df(spark, existing_names)
    )


def test_history_handles_null_empty_and_duplicate_rows(spark):
    duplicate = (1, 1, at_hour(1), ["a", "a", ""])
    captures = [
        duplicate,
        duplicate,
        (1, 1, at_hour(1), ["a"]),
        (2, 2, None, ["a", None]),
        (3, None, at_hour(3), ["a", "b"]),
    ]
    captures += [
        (4, 4, at_hour(4), []),
        (5, 5, at_hour(5), None),
        (None, 1, at_hour(6), [""]),
    ]
    assert collect_rows(history_of(spark, captures, ["b", "b", None])) == [
        (None, None, None, 1, 1, False),
        ("", at_hour(1), at_hour(6), 1, 2, False),
        ("a", at_hour(1), at_hour(3), 2, 5, False),
        *[("b", at_hour(3), at_hour(3), 0, 1, True)] * 2,
    ]
    assert collect_rows(history_of(spark, [], ["a"])) == []


def test_history_shuffles_unaggregated_rows_once(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    captures = [
        (n, n, at_hour(n), [f"{n % 20}-{position}.com" for position in range(10)])
        for n in range(100)
    ]
    *_, aggregated_count, raw_count = sorted(
        get_shuffle_row_counts(history_of(spark, captures))
    )
    assert raw_count == 1000 and 200 <= aggregated_count < 220


def test_history_spreads_skewed_key_across_partitions(spark):
    history = history_of(
        spark, [(n, n // 3, at_hour(n), ["hot.com"] * 2) for n in range(300)]
    )
    assert min(get_shuffle_row_counts(history)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_rows(history) == [
        ("hot.com", at_hour(0), at_hour(299), 100, 600, False)
    ]
