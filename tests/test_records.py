"""Tests for record construction, upserts, updates and data quality reports."""

from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from dropsift.errors import InvalidDataError, MissingInputError, SchemaMismatchError
from dropsift.functions.names import name_id
from dropsift.operators import merge, quality, records
from dropsift.plans import shortlists, upkeep
from dropsift.plans.namespaces import DEV, create_domains
from dropsift.sources.store import Store
from tests.builders import (
    collect_column,
    make_table_df,
    make_domains_df,
    collect_rows,
    save,
    make_df,
)

FULL_ROW = {
    "available": False,
    "valid": True,
    "page_rank": Decimal(5),
    "censored": False,
}


def test_ids_are_unsigned_and_case_sensitive(spark):
    ids = make_domains_df(spark, ["test.com", "Test.com"]).select(name_id("name"))
    assert sorted(row[0] for row in ids.collect()) == [
        6876789143432265576,
        14518509219390353925,
    ]


def test_scan_rejection_reasons(spark):
    cases = [
        (None, nan, "null_name"),
        (" a.com", nan, "space_in_name"),
        ("a.com", nan, "rank_not_a_number"),
        ("a.com", -inf, "rank_out_of_range"),
        ("a.com", 1e15, "rank_out_of_range"),
        ("a.com", 999999999999999.9, None),
        ("a\t\n\xa0.com", -1.0, None),
        ("", None, None),
    ]
    scans = make_table_df(
        spark,
        "domain_scans",
        [{"name": name, "page_rank": rank} for name, rank, _ in cases],
    )
    assert collect_rows(
        records.refused_scans(scans.union(scans)), "scan_id", "reason"
    ) == [
        (scan_id, reason)
        for scan_id, (_, _, reason) in enumerate(cases, start=1)
        if reason
    ]
    assert collect_column(records.filter_accepted_records(scans), "scan_id") == [
        6,
        7,
        8,
    ]


def test_ranks_are_rounded_half_away_from_zero(spark):
    cases = {
        0.0004: "0",
        0.0005: "0.001",
        -0.0005: "-0.001",
        4.0005: "4.001",
        999999999999999.9: "999999999999999.9",
    }
    scans = make_table_df(
        spark, "domain_scans", [{"name": "a", "page_rank": rank} for rank in cases]
    )
    assert [
        rank
        for _, rank in collect_rows(
            records.make_domains(scans, "scan_id"), "scan_id", "page_rank"
        )
    ] == [Decimal(expected) for expected in cases.values()]


def test_name_validation_survives_column_pruning(spark):
    assert (
        records.require_valid_names(make_domains_df(spark, ["a.com", ""])).count() == 2
    )
    with pytest.raises(Exception, match="space_in_name: test com"):
        records.require_valid_names(
            make_domains_df(spark, ["a.com", "test com"])
        ).count()


def test_defaults_apply_to_missing_columns_only(spark):
    assert collect_rows(
        records.apply_defaults(make_df(spark, "NAME string, other int", [("a", 1)]))
    ) == [("a", None, None, 0, None)]
    null_rank_df = make_df(
        spark, "name string, page_rank int, valid boolean", [("a", None, True)]
    )
    assert collect_rows(records.apply_defaults(null_rank_df)) == [
        ("a", None, True, None, None)
    ]
    assert collect_rows(
        records.apply_defaults(null_rank_df.withColumn("page_rank", F.lit(None)))
    ) == [("a", None, True, None, None)]


@pytest.mark.parametrize(
    "columns",
    [
        "title string",
        "name int",
        "name string, valid int",
        "name string, page_rank string",
    ],
)
def test_source_with_schema_mismatch_is_rejected(spark, columns):
    with pytest.raises(SchemaMismatchError):
        records.apply_defaults(make_df(spark, columns, []))


def test_latest_per_name_keeps_entire_latest_row(spark):
    rows = [("a", 1, 9, "x"), ("a", 2, 1, None), ("a", 2, 1, None)]
    writes = make_df(spark, "name string, n int, t int, v string", rows)
    assert collect_rows(merge.get_latest_per_name(writes, ["n"])) == [
        ("a", 2, 1, None, 2)
    ]
    assert collect_rows(merge.get_latest_per_name(writes, ["t", "n"])) == [
        ("a", 1, 9, "x", 2)
    ]


@pytest.mark.parametrize("upsert", [merge.upsert, merge.upsert_few])
def test_incremental_upserts_match_single_batch(spark, upsert):
    scans = make_table_df(
        spark,
        "domain_scans",
        [{"name": f"n{n % 7}", "page_rank": n % 3 or None} for n in range(12)],
    )
    domains = DEV.empty(spark)
    for batch in (scans.filter("scan_id <= 8"), scans.filter("scan_id > 8")):
        domains = upsert(domains, DEV.shape(records.get_latest_scanned_domains(batch)))
    assert collect_rows(domains) == collect_rows(
        DEV.shape(records.get_latest_scanned_domains(scans))
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_lookup_returns_single_row_after_upsert(spark, tmp_path, store_path, copies):
    scans_path = save(
        tmp_path, "domain_scans", [{"name": "test.com", "available": True}] * copies
    )
    upkeep.upsert_domains(spark, store_path, scans_path, strict=True)
    assert collect_rows(shortlists.lookup_domain(spark, store_path, "test.com")) == [
        (14518509219390353925, "test.com", True, None, None, None)
    ]
    assert shortlists.lookup_domain(spark, store_path, "test.co_").isEmpty()


def test_strict_upsert_fails_atomically_on_invalid_name(spark, tmp_path, store_path):
    store = create_domains(spark, store_path)
    scans_path = save(
        tmp_path, "domain_scans", [{"name": "good.com"}, {"name": "test com"}]
    )
    with pytest.raises(InvalidDataError, match="test com"):
        upkeep.upsert_domains(spark, store_path, scans_path, strict=True)
    assert store.version() == 1 and store.read("dev_domains").isEmpty()


def test_upsert_resets_flags_and_skips_rejected_scans(spark, tmp_path, store_path):
    create_domains(
        spark,
        store_path,
        adopt=save(tmp_path, "dev_domains", [{"name": n, **FULL_ROW} for n in "ab"]),
    )
    ranks = [5.0, 2.0, nan]
    scans_path = save(
        tmp_path,
        "domain_scans",
        [{"name": "a", "available": True, "page_rank": rank} for rank in ranks],
    )
    for _ in range(2):
        store = upkeep.upsert_domains(spark, store_path, scans_path)
        domains = collect_rows(store.read("dev_domains").drop("id"))
        assert domains == [("a", True, None, 2, None), ("b", False, True, 5, False)]
        assert collect_rows(store.read("refused_scans")) == [
            (3, 1, "a", "rank_not_a_number")
        ]


def test_invalid_scan_rolls_back_entire_batch(spark, tmp_path, store_path):
    scans = [
        {"batch_id": 1, "name": "a", "page_rank": 1.0},
        {"batch_id": 2, "name": "a", "page_rank": 2.0},
        {"batch_id": 2, "name": "b"},
        {"batch_id": 2, "name": None},
    ]
    store = upkeep.load_scan_batches(
        spark, store_path, save(tmp_path, "domain_scans", scans)
    )
    assert collect_rows(store.read("dev_domains"), "name", "page_rank") == [("a", 1)]
    assert collect_rows(store.read("scan_batches")) == [
        (1, "loaded", None),
        (2, "rolled_back", 4),
    ]


def test_update_writes_nulls_preserves_ids_and_does_not_insert(
    spark, tmp_path, store_path
):
    create_domains(
        spark,
        store_path,
        adopt=save(tmp_path, "dev_domains", [{"name": n, **FULL_ROW} for n in "ab"]),
    )
    edits = [
        {"name": "a", "page_rank": 1.0},
        {"name": "a", "id": 99},
        {"name": "new"},
        {"name": "b", "page_rank": inf},
    ]
    store = upkeep.update_domains(
        spark, store_path, save(tmp_path, "domain_edits", edits)
    )
    assert collect_rows(store.read("dev_domains")) == [
        (1, "a", None, None, None, None),
        (2, "b", False, True, 5, False),
    ]
    assert collect_rows(store.read("refused_edits")) == [(4, "b", "rank_out_of_range")]


def test_update_commits_nothing_on_schema_mismatch(spark, tmp_path, store_path):
    store = create_domains(
        spark,
        store_path,
        adopt=save(tmp_path, "dev_domains", [{"name": "a", **FULL_ROW}]),
    )
    with pytest.raises(
        SchemaMismatchError,
        match="lacks the columns edit_id, id, valid, censored, edited_at",
    ):
        upkeep.update_domains(
            spark, store_path, save(tmp_path, "domain_scans", [{"name": "a"}])
        )
    assert store.version() == 1


def test_update_requires_existing_store(spark, tmp_path, store_path):
    with pytest.raises(MissingInputError, match="no store"):
        upkeep.update_domains(spark, store_path, save(tmp_path, "domain_edits", []))
    assert Store(spark, store_path).version() == 0


def test_promotion_upserts_full_rows_and_preserves_unmatched_rows(
    spark, tmp_path, store_path
):
    prod_rows = [
        {"id": "", "name": "a", "valid": True, "page_rank": Decimal(1)},
        {"id": None, "name": "only"},
    ]
    create_domains(
        spark,
        store_path,
        adopt=save(tmp_path, "dev_domains", [{"id": 2**64 - 1, "name": "a"}]),
    )
    create_domains(
        spark,
        store_path,
        namespace="prod",
        adopt=save(tmp_path, "prod_domains", prod_rows),
    )
    for _ in range(2):
        assert collect_rows(
            upkeep.promote_to_prod(spark, store_path).read("prod_domains")
        ) == [
            (None, "only", None, None),
            ("18446744073709551615", "a", None, None),
        ]


def test_key_violations(spark):
    pairs = [(1, "a"), (1, "b"), (2, "b"), (None, "c"), (3, None), (4, None)]
    edits = make_table_df(
        spark, "domain_edits", [{"id": key, "name": name} for key, name in pairs]
    )
    assert collect_rows(quality.check_keys(edits.union(edits), "edit_id")) == [
        ("id", None, 1, 1),
        ("id", "1", 2, 2),
        ("name", "b", 2, 2),
    ]


def test_enum_violations_and_strict_modes(spark):
    values = [("se", ".com"), (None, None), ("sv", "com"), ("", ".org")]
    details = make_table_df(
        spark,
        "domain_details",
        [
            {"name": "a", "domain_language": language, "tld": tld}
            for language, tld in values
        ],
    )
    assert collect_rows(quality.check_enums(details), "detail_id", "bad_value") == [
        (3, "com"),
        (3, "sv"),
        (4, ""),
    ]
    assert quality.check_enums(details.filter("detail_id < 3"), strict=True).isEmpty()
    with pytest.raises(InvalidDataError):
        quality.check_enums(details, strict=True)
    with pytest.raises(InvalidDataError):
        quality.check_records(
            make_table_df(spark, "domain_scans", [{"name": None}]), strict=True
        )


def test_name_variants_strip_only_one_trailing_dot_and_www_prefix(spark):
    names = [
        "é.com",
        "WWW.É.com.\n",
        "\té.com",
        "é.com..",
        "www.www.é.com",
        "e\u0301.com",
        "www.",
        "www",
    ]
    assert collect_rows(quality.find_name_variants(make_domains_df(spark, names))) == [
        ("\té.com", "é.com", 3),
        ("WWW.É.com.\n", "é.com", 3),
        ("www", "www", 2),
        ("www.", "www", 2),
        ("é.com", "é.com", 3),
    ]
