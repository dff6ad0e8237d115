import random
from collections import Counter, defaultdict

import pytest

from dropsift.llm import queries
from dropsift.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    fetch_sql_rows,
)


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight double")


def assert_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert all(
            abs(row.copies - row.target / max(row.source_size, 1)) < 1 for row in rows
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark, [(1, "", source) for source in ["b", None, "B", "é", "b", "a", ""]]
    )
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    docs = make_documents_df(
        spark,
        [(1, "w " * 10, "a"), (2, "w " * 40, "b"), (3, "w " * 50, "c"), (4, None, "d")],
    )
    weights = make_weights_df(
        spark,
        [("a", 5.0), ("b", 1.0), ("b", 1.0), ("c", 1.0), ("d", 9.0), ("absent", 3.0)],
    )
    targets = {
        row.source: row.target for row in plan_mix(docs, weights, volume=1.5).collect()
    }
    assert targets == pytest.approx({"a": 20, "b": 80, "c": 50, "d": 0})


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 5), rng.choice("hhhabc"))
        for doc_id in range(3_000)
    ]
    docs = make_documents_df(spark, rows)
    weights = make_weights_df(spark, [("h", 1.0), ("a", 1.2), ("b", 0.3)])
    plan = plan_mix(docs, weights, volume=0.6).collect()
    assert_near_targets(plan)
    assert {row.copies for row in plan if row.source == "c"} == {0}
    assert to_sorted_tuples(
        plan_mix(docs.repartition(7), weights, volume=0.6).collect()
    ) == to_sorted_tuples(plan)
    assert to_sorted_tuples(
        plan_mix(docs, weights, volume=0.6, seed=1).collect()
    ) != to_sorted_tuples(plan)


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, None if (doc_id or 0) % 2 else "even")
        for doc_id, text in make_edge_case_rows()
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    weights = make_weights_df(spark, [(None, 1.0), ("even", 1.0), ("x", None)])
    plan = plan_mix(docs, weights, volume=1.5).collect()
    assert to_sorted_tuples((row.doc_id, row.size) for row in plan) == to_sorted_tuples(
        (doc_id, len(tokenize_lowercase(text))) for doc_id, text, _ in rows
    )
    assert_near_targets(plan)
    mixed = mix_sources(docs, weights, volume=1.5)
    assert mixed.columns == [*docs.columns, "copy"]
    expected = Counter((row.doc_id, i + 1) for row in plan for i in range(row.copies))
    assert Counter((row.doc_id, row.copy) for row in mixed.collect()) == expected


def test_query_meets_reference_sql_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    expected = fetch_sql_rows(queries.SOURCE_TARGETS_SQL, sample_dir)
    assert to_sorted_tuples(
        (*row[:3], round(row.target, 5)) for row in plan
    ) == to_sorted_tuples((*row[:3], round(row[3], 5)) for row in expected)
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in plan)
    assert_near_targets(plan)
