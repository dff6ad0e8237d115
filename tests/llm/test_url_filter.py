import random

import pytest
from pyspark.sql import functions as F

from dropsift.llm import queries
from dropsift.llm.boosting import fit_boosted_trees
from dropsift.llm.url_filter import (
    Rule,
    entropy,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from tests.llm.corpora import to_sorted_tuples, uses_python_udf, fetch_sql_rows

URL_CASES = {
    "HTTP://WWW.Example.COM/en/A?b=/c#d": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/1": (
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/fr/?u=http://example.com/": ("net", "/fr/", "net/fr/", "block"),
    "https://Éxample.net/es/"
    + "é1/" * 20_000: ("Éxample.net", "/es/" + "é1/" * 20_000, "net/es/", "block"),
    "https://example.com?next=/en/": ("example.com", "", None),
    "https://example.com:8080/en/\n": ("example.com:8080", "/en/\n", None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_entropy(spark):
    texts = spark.createDataFrame(
        [("",), ("aaaa",), ("a\n😀b",), ("aab",)], "text string"
    )
    assert [
        row[0] for row in texts.select(entropy(F.col("text"))).collect()
    ] == pytest.approx([0, 0, 2, 0.9182958])


def test_boosted_trees_learn_feature_interaction(spark):
    df = spark.range(2_000).selectExpr(
        "id % 40 AS a", "id div 40 AS b", "int(NULL) AS c"
    )
    label = (F.col("a") > 10) != (F.col("b") > 35)
    model = fit_boosted_trees(df, ["a", "b", "c"], label, trees=3, depth=2)
    assert df.filter((model.probability() > 0.5) != label).count() == 0


def test_model_blocks_unseen_urls_by_lexical_features(spark):
    rng = random.Random(0)

    def generate_url(blocked):
        site = "".join(
            rng.choices(
                "abcdef0123456789" if blocked else "aeilnrst", k=rng.randint(8, 16)
            )
        )
        return f"https://{site}.test/{'x/' * rng.randrange(3)}?{'&k=v' * rng.randrange(2 + 4 * blocked)}"

    rows = [(generate_url(i % 3 == 0), i % 3 == 0, i >= 600) for i in range(900)]
    labelled = spark.createDataFrame(
        rows, "url string, blocked boolean, unseen boolean"
    )
    model = train_url_model(labelled.filter("NOT unseen"), trees=4)
    predictions = classify_urls(labelled.filter("unseen"), [], model).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) >= 0.97 * len(predictions)


def test_applies_rules_and_handles_edge_case_rows(spark):
    urls = [*URL_CASES, *URL_CASES]
    pages = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    pages = pages.withColumns(
        {
            name: F.lit("extra")
            for name in ["Host", "verdict", "suffix", "length", "fit"]
        }
    )
    model = train_url_model(label_by_rules(pages, queries.URL_RULES), trees=1)
    rows = classify_urls(pages, queries.URL_RULES, model).collect()
    assert len(rows) == len(urls) and {row.suffix for row in rows} == {"extra"}
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(URL_CASES[row.url])
        ] == URL_CASES[row.url]
        assert row.verdict in ("allow", "block")

    untrained = train_url_model(label_by_rules(pages.limit(0), []))
    conflicting_rules = [Rule("net", "/", blocks=False), Rule("net", "/", blocks=True)]
    verdicts = classify_urls(pages, conflicting_rules, untrained).select(
        "rule", "verdict"
    )
    assert set(verdicts.collect()) == {("net/", "block"), (None, "allow")}
    assert classify_urls(pages.limit(0), conflicting_rules, untrained).collect() == []


def test_query_matches_reference_sql_and_model_agrees_with_rules(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    rows = result.collect()
    assert to_sorted_tuples(row[:4] for row in rows) == fetch_sql_rows(
        queries.FITTING_URL_RULES_SQL, sample_dir
    )
    agrees_with_rule = [
        (row.block_score > 0.5) == (row.verdict == "block") for row in rows if row.rule
    ]
    assert sum(agrees_with_rule) > 0.95 * len(agrees_with_rule) and not uses_python_udf(
        result
    )
