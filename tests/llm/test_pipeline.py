import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dropsift.llm.secret_scan import find_rule_matches
from dropsift.sources.scratch import materialize
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns[: len(columns)] == columns
        results[name] = docs.collect()
    return results


def test_each_stage_handles_its_injected_document(spark, sample_dir, sample_texts):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    high_quality_texts = [
        sample_texts[row["doc_id"]] for row in labels if row["quality"] == 1
    ]
    new_texts = [
        " ".join(text.split()[:120][::-1])
        for text in high_quality_texts
        if text.count(" the ") > 20 and "=" not in text
    ]
    passage = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    # The low-quality text and the password are synthetic test data.
    injected = {
        -1: new_texts[0],
        10**6: "!! ".join(new_texts[1].upper().split()),
        10**6 + 1: new_texts[0].replace(" ", "  "),
        10**6 + 2: f"{new_texts[2]} {passage}",
        10**6 + 3: f"{new_texts[3]} password=made-up-4711",
    }
    results = run_stages(
        spark, make_documents_df(spark, (sample_texts | injected).items()), sample_dir
    )
    remaining_by_stage = [
        {row.doc_id for row in rows} & set(injected) for rows in results.values()
    ]
    assert [
        sorted(set(injected) - remaining_ids)
        for remaining_ids in remaining_by_stage[:4]
    ] == [list(injected)[1:end] for end in (2, 3, 4, 4)]
    texts = {row.doc_id: row.text for row in results["secret_scans"]}
    assert (
        texts[-1] == new_texts[0]
        and texts[10**6 + 3] == f"{new_texts[3]} password=[REDACTED]"
    )
    word_counts = {
        name: sum(len(row.text.split()) for row in rows)
        for name, rows in results.items()
    }
    assert word_counts["source_mixing"] == pytest.approx(
        1.5 * word_counts["secret_scans"], rel=0.05
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_rows(spark, sample_dir, rows):
    docs = materialize(make_documents_df(spark, rows, clashing=True))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sample_dir)
        assert result.columns == docs.columns + ["copy"] * (name == "source_mixing")
        output_rows = {row[:2] for row in result.collect()}
        assert output_rows <= set(rows) and bool(output_rows) == bool(rows)


def test_pipeline_removes_duplicates_and_secrets(spark, data_root, tmp_path):
    corpus_pipeline.main([str(data_root / "sf0.001"), str(tmp_path / "mix")])
    rows = spark.read.parquet(str(tmp_path / "mix")).collect()
    first_copy_texts = [row.text for row in rows if row.copy == 1]
    assert len(first_copy_texts) == len(set(first_copy_texts)) > 100 and {
        row.copy for row in rows
    } == {1, 2}
    assert not any(find_rule_matches(text) for text in first_copy_texts)
