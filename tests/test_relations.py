"""Test graph and similarity operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropsift.operators import details, graph, links, lookalikes, similarity
from dropsift.sources.scratch import materialize
from tests.builders import (
    make_table_df,
    sort_rows,
    make_domains_df,
    collect_rows,
    get_shuffle_row_counts,
    make_df,
)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def label_of(name: str) -> str:
    return name.lower().split(".")[0]


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    first_mismatch = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        a != b and b[first_mismatch + 1 :] == a[first_mismatch + (len(a) == len(b)) :]
    )


def make_wanted_and_taken_df(spark, wanted_names, taken_names):
    rows = [
        {"name": name, "valid": True, "page_rank": Decimal(1), "censored": False}
        for name in wanted_names
    ]
    return make_table_df(
        spark,
        "dev_domains",
        rows + [{"name": name, "valid": False} for name in taken_names],
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(graph, "MIN_TASK_EDGES", 50)
    monkeypatch.setattr(graph, "MAX_TASK_EDGES", 200)
    monkeypatch.setattr(graph, "SHARD_LINKS", 10)


@pytest.fixture(scope="module")
def names():
    rng = random.Random(3)
    labels = ("".join(rng.choices("abcÉé🌿", k=rng.randint(4, 7))) for _ in range(400))
    random_names = {label + rng.choice([".com", ".x.org"]) for label in labels}
    edge_cases = {"", ".com", "q.com", "qr.com", "rq.com", "\n.com"}
    edge_cases |= {"z" * 3000, "z" * 3001 + ".com", "z" * 1500 + "y" + "z" * 1499}
    return sorted(
        random_names
        | edge_cases
        | {"w" * length + ".com" for length in (62, 63, 64, 65)}
    )


def test_connected_components_with_long_chains_and_hubs(spark, small_tasks):
    rng = random.Random(4)
    chain = [f"c{n}" for n in rng.sample(range(700), 700)]
    edges = list(itertools.pairwise(chain)) + [("hub", f"s{n}") for n in range(600)]
    edges += [("", ""), ("x", "y"), ("y", "x")]
    edges += [(f"r{rng.randrange(500)}", f"r{rng.randrange(500)}") for _ in range(260)]
    nodes = {node for edge in edges for node in edge} | {"alone"}
    components_df = graph.with_connected_components(
        make_df(spark, "node string", zip(nodes)),
        make_df(spark, "a string, b string", edges),
    )

    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, reference_components(nodes, edges).values())
    )


def test_lookalike_clusters_match_reference(spark, small_tasks, names):
    edges = [
        (a, b)
        for a, b in itertools.combinations(names, 2)
        if label_of(a) == label_of(b) or is_one_edit_apart(label_of(a), label_of(b))
    ]
    clusters = reference_components(names, edges)
    assert 20 < len(set(map(frozenset, clusters.values()))) < len(names) - 50
    assert collect_rows(
        lookalikes.cluster_lookalikes(make_domains_df(spark, names))
    ) == [
        (name, min(map(label_of, clusters[name])), len(clusters[name]))
        for name in names
    ]


def test_lookalikes_of_taken_match_reference(spark, names):
    wanted_names = [name for name in names[::2] if name.endswith((".com", ".org"))]
    rows = [
        {
            "name": name,
            "valid": name in wanted_names,
            "page_rank": Decimal(1),
            "censored": False,
        }
        for name in names
    ]
    expected = [
        (a, b)
        for a in wanted_names
        for b in names
        if b not in wanted_names and is_one_edit_apart(label_of(a), label_of(b))
    ]
    assert (
        expected
        and collect_rows(
            lookalikes.find_lookalikes_of_taken(
                make_table_df(spark, "dev_domains", rows)
            )
        )
        == expected
    )


@pytest.mark.parametrize("hash_values", [None, 3])
def test_lookalikes_handle_null_empty_and_duplicate_names_and_hash_collisions(
    spark, monkeypatch, hash_values
):
    labels = [
        "".join(letters)
        for length in range(4)
        for letters in itertools.product("aÉ🌿", repeat=length)
    ]
    wanted_names = [f"{label}.com" for label in labels] + ["a.com", "A.x.org", None]
    taken_names = [f"{label}.io" for label in labels] + ["aa.io", "aé", "", None]
    expected = [
        (a, b)
        for a in wanted_names
        for b in taken_names
        if None not in (a, b) and is_one_edit_apart(label_of(a), label_of(b))
    ]
    if hash_values:
        xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda *columns: F.pmod(xxhash64(*columns), F.lit(hash_values)),
        )
    assert collect_rows(
        lookalikes.find_lookalikes_of_taken(
            make_wanted_and_taken_df(spark, wanted_names, taken_names)
        )
    ) == sort_rows(expected)
    assert (
        collect_rows(
            lookalikes.find_lookalikes_of_taken(
                make_wanted_and_taken_df(spark, wanted_names, [])
            )
        )
        == []
    )


def test_lookalikes_shuffle_each_deletion_variant_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    labels = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(100)]
    domains_df = make_wanted_and_taken_df(
        spark,
        [f"{label}.com" for label in labels],
        [f"z{label[1:]}.com" for label in labels],
    )
    variant_count = 2 * sum(map(len, labels))
    assert (
        variant_count
        < sum(get_shuffle_row_counts(lookalikes.find_lookalikes_of_taken(domains_df)))
        < 1.5 * variant_count
    )


def test_lookalikes_avoid_join_explosion_on_common_label(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    wanted_names, taken_names = (
        [f"www.{n}.{tld}" for n in range(200)] for tld in ("com", "io")
    )
    pairs_df = lookalikes.find_lookalikes_of_taken(
        make_wanted_and_taken_df(
            spark, [*wanted_names, "a.com"], [*taken_names, "b.io"]
        )
    )
    assert max(get_shuffle_row_counts(pairs_df)) < 300 and collect_rows(pairs_df) == [
        ("a.com", "b.io")
    ]


def test_owner_clusters(spark):
    # All contact details are synthetic.
    contacts = [
        ("a", "old@mail.example", None),
        ("a", " One@Mail.example ", "+999.1"),
        ("b", "one@mail.example", "+999 2"),
        ("c", None, "(999) 2"),
        ("d", "old@mail.example", "n/a"),
        ("e", "", "none"),
        ("f", " ", None),
        ("g", "9991", ""),
        ("9992", None, None),
    ]
    rows = [
        {"name": name, "whois_email": email, "whois_phone": phone}
        for name, email, phone in contacts
    ]
    assert collect_rows(
        details.cluster_by_owner(make_table_df(spark, "domain_details", rows))
    ) == sort_rows(
        [(name, "a", 3) for name in "abc"]
        + [(name, name, 1) for name in ["d", "e", "f", "g", "9992"]]
    )


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1.0)
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def test_page_rank_with_hubs_and_edge_case_links(spark, small_tasks):
    rng = random.Random(5)
    sources = ["hub"] * 60 + [f"n{n}" for n in range(60)]
    targets = ["sink", None, ""] * 20 + [f"n{n}" for n in range(90)]
    backlink_rows = [
        (rng.choice(sources), rng.choice(targets), rng.choice([True, False, None]))
        for _ in range(500)
    ]
    edges = {
        (a, b)
        for a, b, nofollow in backlink_rows
        if b not in (None, a) and not nofollow
    }
    backlinks_df = make_df(
        spark, "source_name string, target_name string, nofollow boolean", backlink_rows
    )
    assert dict(links.compute_page_rank(backlinks_df).collect()) == pytest.approx(
        reference_page_rank(edges, 20), rel=1e-12
    )


@pytest.mark.parametrize("iterations", [1, 3])
@pytest.mark.parametrize(
    "edges", [["ab"], ["ab", "ba", "ca"]], ids=["one_edge", "no_idle_node"]
)
def test_page_rank_of_tiny_graphs(spark, edges, iterations):
    scores_df = graph.page_rank(make_df(spark, "a string, b string", edges), iterations)
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(edges, iterations), rel=1e-12
    )


def test_similar_labels_with_common_prefix(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SLICE_LABELS", 20)
    rng = random.Random(6)

    def make_random_word(length):
        return "".join(rng.choices("abcdefghijklmnopé🌿", k=length))

    labels = {"sharedstemofmany" + make_random_word(5) for _ in range(500)} | {
        make_random_word(16) for _ in range(300)
    }
    labels |= {
        label + make_random_word(rng.randint(1, 7)) for label in sorted(labels)[::2]
    }
    labels |= {"", "ab", "abc", "aaa", "aaaa", "xyz" * 2000, "xyz" * 2000 + "x"}
    trigrams = {
        label: {label[n : n + 3] for n in range(len(label) - 2)}
        for label in labels
        if len(label) >= 3
    }
    expected = {
        (a, b): jaccard
        for a, b in itertools.combinations(sorted(trigrams), 2)
        if (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= 0.7
    }
    actual = collect_rows(
        similarity.find_similar_labels(
            make_domains_df(
                spark, [f"{label}.{tld}" for label in labels for tld in "xy"]
            )
        )
    )
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 300
    assert all(expected[a, b] == jaccard for a, b, jaccard in actual)


def test_similar_labels_are_materialized_once_not_per_band(spark, monkeypatch):
    rng, materialized_counts = random.Random(7), []

    def materialize_and_count(df):
        materialized_counts.append((df := materialize(df)).count())
        return df

    labels = {
        "sharedstem" + "".join(rng.choices("abcdefgh", k=rng.randint(1, 5)))
        for _ in range(400)
    }
    labels |= {"abcdefghi", "abcdefghijkl"}
    monkeypatch.setattr(similarity, "materialize", materialize_and_count)
    pairs = collect_rows(similarity.find_similar_labels(make_domains_df(spark, labels)))
    assert len(pairs) > 300 and ("abcdefghi", "abcdefghijkl", 0.7) in pairs
    assert sum(materialized_counts) <= 2 * len(labels)
    monkeypatch.setattr(similarity, "SLICE_LABELS", 20)
    assert (
        collect_rows(similarity.find_similar_labels(make_domains_df(spark, labels)))
        == pairs
    )
