"""Test inlined and join-based blocklist matching against plain string searches. All terms are synthetic."""

import random
import re

import pytest

from dropsift.functions.words import split_words
from dropsift.operators.screening import Blocklist, load_blocklist
from dropsift.operators.segmentation import segment_name_words
from dropsift.sources.inputs import read_blocklist_lines
from tests.builders import (
    collect_column,
    get_executed_plan,
    make_table_df,
    make_domains_df,
    collect_rows,
)

TERMS = ["old", "red-rod", "com", "a.b", "x+", "é🌿", "ab", "abab", "b", "[", "\\e"]
EDGE_CASE_NAMES = [
    "",
    ".",
    "cold-gear.com",
    "red-rod-7.net",
    "gear.com",
    "com",
    "OLD",
    "old\n",
    "É🌿.x",
    "🌿é🌿-.x\n",
    "aXb.c",
]


def make_blocklist(spark, terms, **options):
    return Blocklist(
        make_table_df(
            spark, "blocklist_lines", [{"line_text": term} for term in terms]
        ),
        **options,
    )


@pytest.fixture(params=[{}, {"max_inline_terms": 0}], ids=["compiled", "joined"])
def options(request):
    return request.param


@pytest.fixture(scope="module")
def names():
    rng = random.Random(1)
    random_names = {
        "".join(rng.choices("aAb-.x+[\\e", k=rng.randint(1, 9))) for _ in range(300)
    }
    return sorted(
        random_names
        | {*EDGE_CASE_NAMES, "c" * 5000 + "-old.com", "c" * 5000 + "old.com"}
    )


def get_screened_text(name):
    return name.lower().rpartition(".")[0] if "." in name else name.lower()


def is_token(term, name):
    return (
        re.search(rf"(?<![^-.]){re.escape(term)}(?![^-.])", get_screened_text(name))
        is not None
    )


def test_load_blocklist_normalizes_and_deduplicates_terms(spark, tmp_path):
    (tmp_path / "terms.txt").write_bytes("Hot \nhot\n\n  \n\tTab\r\nÖl'-2".encode())
    terms_df = load_blocklist(read_blocklist_lines(spark, str(tmp_path / "terms.txt")))
    assert collect_column(terms_df, "term") == ["\ttab", "hot", "öl'-2"]


def test_flags_match_plain_search(spark, options, names):
    blocklist = make_blocklist(spark, TERMS, **options)
    flagged_df = blocklist.flag(make_domains_df(spark, names, censored=True))
    flagged_df = blocklist.flag(
        blocklist.flag(flagged_df, "token", mode="token"), "long", min_length=3
    )
    assert collect_rows(flagged_df, "name", "censored", "token", "long") == [
        (
            name,
            any(term in get_screened_text(name) for term in TERMS),
            any(is_token(term, name) for term in TERMS),
            any(term in get_screened_text(name) for term in TERMS if len(term) >= 3),
        )
        for name in names
    ]


def test_term_hits_match_plain_search(spark, options, names):
    terms = [*TERMS, "unused", "c" * 150]
    matched_terms = {
        name: [term for term in terms if term in get_screened_text(name)]
        for name in names
    }
    assert collect_rows(
        make_blocklist(spark, terms, **options).term_hits(make_domains_df(spark, names))
    ) == [
        (
            term,
            sum(term in matched_terms[name] for name in names),
            sum(is_token(term, name) for name in names),
            sum(matched_terms[name] == [term] for name in names),
        )
        for term in sorted(terms)
    ]


def test_empty_blocklist_flags_nothing(spark):
    empty_blocklist = make_blocklist(spark, ["", "  "])
    assert collect_column(
        empty_blocklist.flag(make_domains_df(spark, ["", "a.com"])), "censored"
    ) == [False, False]
    assert empty_blocklist.term_hits(make_domains_df(spark, ["a.com"])).isEmpty()


def test_flag_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="substring, token"):
        make_blocklist(spark, TERMS).flag(make_domains_df(spark, []), mode="fuzzy")


def test_small_blocklist_avoids_shuffles_and_python_udfs(spark, data_root):
    domains_df = spark.read.parquet(str(data_root / "sf0.001" / "dev_domains.parquet"))
    plan = get_executed_plan(make_blocklist(spark, TERMS).flag(domains_df))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_split_words_preserves_all_characters():
    costs = {"gear": 3.0, "shop": 3.0, "ho": 9.0}
    assert split_words("gearshop24", costs) == ["gear", "shop", "24"]
    assert split_words("zyxhovutgear", costs) == ["zyxhovut", "gear"]
    assert split_words("", costs) == []
    assert "".join(split_words("🌿gear" * 2000, costs)) == "🌿gear" * 2000


def test_short_term_matches_only_whole_words(spark):
    hyphenated_names = ["gear-shop.com", "book-shop.com", "gear-book.net"]
    domains_df = make_domains_df(
        spark,
        [*hyphenated_names, "GearShop.com", "hogear.com", "xvlorkx.com", "", "-.-"],
    )
    result_df = segment_name_words(domains_df, make_blocklist(spark, ["ho", "vlork"]))
    results_by_name = {name: rest for name, *rest in collect_rows(result_df)}
    assert results_by_name["GearShop.com"] == ["gear shop", True, False]
    assert results_by_name["hogear.com"] == ["ho gear", True, True]
    assert results_by_name["xvlorkx.com"][1:] == [True, True]
    assert results_by_name[""] == results_by_name["-.-"] == ["", False, False]


def test_segmentation_recognizes_rare_and_long_words(spark):
    long_word = "abcdefghijklmnopqrstuvwxy"
    rare_names_df = spark.range(200_001).selectExpr(
        "concat('q', translate(id, '0123456789', 'bcdfgjklmn'), '-.com') AS name"
    )
    domains_df = make_domains_df(
        spark,
        [
            "gear-shop.com",
            f"{long_word}-7.com",
            "gearshop.com",
            f"{long_word}{long_word}gear.com",
        ],
    )
    result_df = segment_name_words(
        rare_names_df.union(domains_df.select("name")), make_blocklist(spark, ["ho"])
    )
    assert collect_rows(
        result_df.filter("name NOT LIKE '%-%'"), "words", "censored"
    ) == [
        (f"{long_word} {long_word} gear", False),
        ("gear shop", False),
    ]


def test_dictionary_resolves_ambiguous_segmentation(spark):
    word_counts = [
        (" Car", 40),
        ("car", 40),
        ("petshop ", 50),
        ("carpet", 1),
        ("shop", 9),
        ("öl", 5),
        ("carpetshop", -1),
    ]
    dictionary_df = make_table_df(
        spark,
        "word_counts",
        [{"word": word, "occurrences": count} for word, count in word_counts],
    )
    result_df = segment_name_words(
        make_domains_df(spark, ["CarPetshopÖl.com"]),
        make_blocklist(spark, ["ho"]),
        dictionary_df,
    )
    assert collect_rows(result_df) == [
        ("CarPetshopÖl.com", "car petshop öl", True, False)
    ]
