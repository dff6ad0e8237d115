import random
from collections import defaultdict
from itertools import accumulate

import numpy as np

from dropsift.llm import queries
from dropsift.llm.chunk_dedup import (
    chunk_documents,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def collect_chunks_by_id(docs, texts):
    chunks = defaultdict(list)
    for row in sorted(chunk_documents(docs).collect(), key=lambda row: row.start):
        chunks[row.key.doc_id].append(
            texts[row.key.doc_id].encode()[row.start : row.end]
        )
    return chunks


def test_gear_hash_matches_rolling_recurrence():
    data = np.random.default_rng(0).integers(0, 256, 300).astype(np.uint8)
    byte_hashes = [
        int(compute_gear_hashes(data[index : index + 1])[0])
        for index in range(len(data))
    ]
    assert compute_gear_hashes(data).tolist() == list(
        accumulate(byte_hashes, lambda acc, x: (2 * acc + x) % 2**16)
    )


def test_chunks_reconstruct_text_and_are_stable_under_insertions(spark):
    text = generate_text(800, 1)
    texts = {
        1: text,
        2: "inserted " + text[:2000] + "!" + text[2000:],
        3: "😀é" * 900,
        4: "x",
        5: text,
    }
    chunks = collect_chunks_by_id(make_documents_df(spark, texts.items()), texts)
    assert {
        doc_id: "".join(chunk.decode() for chunk in doc_chunks)
        for doc_id, doc_chunks in chunks.items()
    } == texts
    assert (
        max(len(chunk) for doc_chunks in chunks.values() for chunk in doc_chunks) < 260
    )
    assert chunks[1] == chunks[5] and len(chunks[1]) > 80
    assert len(set(chunks[1]) - set(chunks[2])) <= 5


def test_removes_duplicate_fifty_word_passages_from_later_documents_only(spark):
    rows = []
    for index in range(300):
        passage, prefix_length = generate_text(51, f"passage {index}"), random.Random(
            index
        ).randrange(40)
        rows += [
            (
                doc_id,
                f"{generate_text(prefix_length, doc_id)} {passage} {generate_text(30, f'end {doc_id}')}",
            )
            for doc_id in (index, 1000 + index)
        ]
    result = remove_repeated_chunks(make_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in result if row.n_removed} == set(range(1000, 1300))
    assert all(
        row.text == dict(rows)[row.doc_id] for row in result if row.doc_id < 1000
    )


def test_deduplicates_repeated_passage_within_document(spark):
    passage = generate_text(200, "again")
    (row,) = remove_repeated_chunks(
        make_documents_df(spark, [(1, f"{passage} {generate_text(30, 2)} {passage}")])
    ).collect()
    assert row.text.startswith(passage) and row.n_removed > 0.85 * len(passage.encode())


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    result = remove_repeated_chunks(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(
        (doc_id, len((text or "").encode())) for doc_id, text in rows
    )
    assert all(len(row.text.encode()) == row.n_bytes - row.n_removed for row in result)
    assert to_sorted_tuples(
        [row.doc_id] for row in result if row.n_removed
    ) == to_sorted_tuples([[6], [8], [None], [2**63 - 2]])
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_substring_dedup_removes_long_runs_of_duplicate_chunks(
    spark, sample_dir, sample_texts
):
    chunks = collect_chunks_by_id(
        queries.read_corpus_table(spark, sample_dir, "documents"), sample_texts
    )
    seen, expected = set(), {}
    for doc_id in sorted(sample_texts):
        deduplicated, duplicate_run = b"", b""
        for chunk in [*chunks[doc_id], b""]:
            if chunk and chunk in seen:
                duplicate_run += chunk
            else:
                deduplicated = (
                    deduplicated
                    + (duplicate_run if len(duplicate_run) < 80 else b"")
                    + chunk
                )
                duplicate_run = b""
            seen.add(chunk)
        expected[doc_id] = deduplicated.decode()
    assert {
        row.doc_id: row.text
        for row in queries.substring_dedup(spark, sample_dir).collect()
    } == expected
    assert expected != sample_texts
