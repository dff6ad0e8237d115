import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from dropsift.llm import queries
from dropsift.llm.quality import (
    dual_coordinate_descent,
    log_count_ratios,
    train_quality_model,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def generate_junk_text(seed):
    """Generate deliberately low-quality text for testing."""
    words = generate_text(40, seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join([words[0]] * 40)][
        seed % 3
    ]


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def collect_scores(docs, model):
    return [row[0] for row in docs.select(model.score("text")).collect()]


def test_solver_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3))
    labels = np.sign(features @ [1, -2, 0.5] + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        np.tile(range(3), 60), features.ravel(), np.arange(61) * 3, labels, 0.1, 3
    )

    def objective(solution):
        return (
            solution @ solution / 2
            + 0.1
            * np.maximum(0, 1 - labels * (features @ solution[:3] + solution[3])).sum()
        )

    fitted = np.append(weights, bias)
    assert objective(fitted) < 1.01 * min(
        objective(fitted + step) for step in rng.normal(0, 0.05, (2_000, 4))
    )


def test_log_count_ratios_favor_class_with_higher_ngram_frequency():
    ratios = log_count_ratios(bad=np.array([9.0, 0, 0]), good=np.array([0.0, 99, 0]))
    assert ratios[0] < -2 and ratios[1] > 2 and ratios[2] == 0


def test_shard_averaged_model_classifies_unseen_text_regardless_of_partitioning(spark):
    rows = [
        (
            doc_id,
            generate_text(40, doc_id) if doc_id % 4 else generate_junk_text(doc_id),
        )
        for doc_id in range(400)
    ]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    )
    scores = collect_scores(
        docs, train_quality_model(docs, labels, max_rows=250, shard_indicators=8_000)
    )
    assert [score >= 0.3 for score in scores[300:]] == [
        doc_id % 4 > 0 for doc_id in range(300, 400)
    ]
    retrained_model = train_quality_model(
        docs.repartition(5), labels, max_rows=250, shard_indicators=8_000
    )
    assert collect_scores(docs, retrained_model) == pytest.approx(scores)


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    labels = make_labels_df(
        spark,
        [
            (1, 0),
            (5, 1),
            (5, 1),
            (7, 1),
            (8, 0),
            (8, 1),
            (4, None),
            (6, 7),
            (None, 1),
            (99, 0),
        ],
    )
    scores = collect_scores(docs, train_quality_model(docs, labels))
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1] == scores[2] and scores[4] == scores[5] > 0.5 > scores[0]
    )
    clean_labels = make_labels_df(spark, [(1, 0), (5, 1), (7, 1), (8, 0)])
    assert collect_scores(
        docs, train_quality_model(docs.dropDuplicates(["doc_id", "text"]), clean_labels)
    ) == pytest.approx(scores)
    assert set(
        collect_scores(docs, train_quality_model(docs, make_labels_df(spark, [])))
    ) == {0.5}
    assert (
        collect_scores(docs.limit(0), train_quality_model(docs.limit(0), labels)) == []
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample_texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in sample_texts
    }
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.92
