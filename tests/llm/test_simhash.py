import random

import numpy as np
import pytest
import xxhash

from dropsift.llm import queries
from dropsift.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
)


def reference_simhash(text):
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 1 << bit) > len(hashes)
    )


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_id is not None
            and components[other_fingerprint] == components[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


@pytest.mark.parametrize(
    "distance, shard_bytes, slice_size",
    [(4, None, 4096), (4, 3, 20), (0, 2, 9), (6, 2, 50)],
)
def test_index_finds_same_components_as_brute_force(
    spark, distance, shard_bytes, slice_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(250):
        base_fingerprint = rng.getrandbits(64)
        mutated_bytes = rng.sample(range(8), min(distance + rng.randrange(2), 8))
        fingerprints |= {
            base_fingerprint,
            base_fingerprint
            ^ sum(1 << 8 * byte + rng.randrange(8) for byte in mutated_bytes),
        }
    fingerprints |= {
        sum(1 << 4 * bit + 3 for bit in rng.sample(range(16), 6)) for _ in range(250)
    }
    fingerprints = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(
        fingerprints_df, distance, shard_bytes, slice_size
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, "a B"), (21, " A\n\nb "), (22, "a b c d e")]
    assert to_sorted_tuples(
        find_near_duplicate_groups(
            make_documents_df(spark, rows, clashing=True)
        ).collect()
    ) == to_sorted_tuples(brute_force_clusters(rows))
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(2000, "original")
    other_text = generate_text(50, "other")
    rows = [
        (9, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, other_text),
        (None, other_text),
        (4, None),
    ]
    docs = make_documents_df(spark, [*rows, (5, "")], clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(
        row[:2] for row in deduplicated.collect()
    ) == to_sorted_tuples([(3, text + " more"), (None, other_text), (4, None)])


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert to_sorted_tuples(
        queries.simhash_groups(spark, sample_dir).collect()
    ) == to_sorted_tuples(brute_force_clusters(sample_texts.items()))
