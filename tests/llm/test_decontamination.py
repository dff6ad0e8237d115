import math
import random

import pytest

from dropsift.llm import queries
from dropsift.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    fetch_sql_rows,
)


def tokenize(text):
    return tokenize_lowercase(text, "[0-9a-z\x80-\U0010ffff]+")


def brute_force_matches(rows, items, containment=1.0):
    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for start in range(max(len(words) - 12, bool(words)))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_items = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            width = min(len(ngram), 4)
            offsets = range(len(ngram) - width + 1)
            for start in range(len(words) - len(ngram) + 1):
                window = words[start : start + len(ngram)]
                shingle_matches = (
                    window[i : i + width] == ngram[i : i + width] for i in offsets
                )
                if (
                    window == ngram
                    or containment < 1
                    and sum(shingle_matches) >= math.ceil(containment * len(offsets))
                ):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_items.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_items - {None}
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, words string"
    )


def collect_matches(spark, rows, items, **options):
    result = find_contamination(
        make_documents_df(spark, rows, clashing=True),
        make_benchmark_df(spark, items),
        **options,
    )
    return to_sorted_tuples(result.drop("key").collect())


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_prefix_filter_matches_brute_force(spark, containment):
    rng = random.Random(7)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=length)))
        for item_id, length in enumerate([3, 4, 6, 13, 14, 30])
    ]
    items += [(10, "A. B, c-d!"), (11, "é"), (12, items[-1][1])]
    rows = []
    for doc_id in range(80):
        passage = rng.choice(items)[1].split()[rng.randrange(2) :]
        padding = [rng.choices("abcdÉ", k=rng.choice([0, 1, 9, 40])) for _ in range(2)]
        passage = [word if rng.random() > 0.04 else "z" for word in passage]
        rows.append((doc_id, " ".join(padding[0] + passage + padding[1])))
    assert collect_matches(
        spark, rows, items, containment=containment
    ) == to_sorted_tuples(brute_force_matches(rows, items, containment))


def test_handles_edge_case_rows(spark):
    passage = " ".join(generate_text(90, "shared").split()[10:25])
    items = [(1, passage), (1, passage), (2, None), (3, "?!"), (None, "ONE")]
    assert collect_matches(spark, make_edge_case_rows(), items) == to_sorted_tuples(
        brute_force_matches(make_edge_case_rows(), items)
    )
    assert collect_matches(spark, [(1, "some words")], []) == [(1, 2, 0, [], False)]
    assert collect_matches(spark, [], items) == []


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = generate_text(13, "item")
    rows = [
        (1, f"{passage} {generate_text(247, 1)}"),
        (2, f"{passage} {generate_text(248, 2)}"),
        (None, passage),
        (None, None),
    ]
    docs = make_documents_df(spark, [*rows, (1, "clean"), (1, "clean")], clashing=True)
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, [(1, passage)]))
    assert clean_docs.columns == docs.columns
    assert to_sorted_tuples(
        row[:2] for row in clean_docs.collect()
    ) == to_sorted_tuples([rows[1], (None, None), (1, "clean"), (1, "clean")])


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    rows = result.collect()
    assert to_sorted_tuples(rows) == fetch_sql_rows(
        queries.BENCHMARK_CONTAMINATION_SQL, sample_dir
    )
    assert any(row.contaminated for row in rows) and not uses_python_udf(result)
