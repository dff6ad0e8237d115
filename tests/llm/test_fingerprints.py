import random

import pytest
import xxhash
from pyspark.sql import functions as F

from dropsift.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_versions,
    parse_sketch,
    sketch_difference,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)


def digests(text):
    paragraphs = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64(line.encode(), seed=42).digest(), signed=True)
        for line in paragraphs
    }


def assert_exact(old, new, change):
    old, new = digests(old), digests(new)
    assert (change.removed, change.added, change.complete) == (
        sorted(old - new),
        sorted(new - old),
        True,
    )
    assert change.likeness == pytest.approx(
        len(old & new) / len(old | new) if old | new else 1
    )


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare_pairs(spark, pairs):
    return compare_versions(
        spark.createDataFrame(pairs, "old string, new string"), "old", ["new"]
    )


def test_decoding_recovers_changed_paragraphs_and_retries_with_wider_sketch(spark):
    rng = random.Random(3)
    pairs = [
        tuple(
            make_paragraphs(rng.sample(range(90), rng.randrange(70))) for _ in range(2)
        )
        for _ in range(150)
    ]
    pairs += [
        (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001))),
        (make_paragraphs(range(1_500)), make_paragraphs(range(1_500, 3_000))),
    ]
    result = compare_pairs(spark, pairs)
    rows = result.collect()
    for row in rows:
        assert_exact(row.old, row.new, row.new_change)
    assert (
        rows[-2].new_change.width == DEFAULT_SKETCH_WIDTH
        and rows[-1].new_change.width > 1_000
    )
    assert max(
        len(row.old_fingerprint) for row in rows
    ) < 2_000 and not uses_python_udf(result)


def test_recovers_small_diff_from_stored_fingerprints_alone(spark):
    old = make_paragraphs(range(500))
    new = make_paragraphs([*range(3, 500), 777])
    pairs = [(old, new), (None, "one line"), (old, None)]
    fingerprints = compare_pairs(spark, pairs).select(
        "old_fingerprint", "new_fingerprint"
    )
    change = sketch_difference(
        parse_sketch("old_fingerprint"), parse_sketch("new_fingerprint")
    )
    edited, created, incomplete = (
        row[0]
        for row in spark.createDataFrame(fingerprints.collect())
        .select(change)
        .collect()
    )
    assert (set(edited.removed), set(edited.added)) == (
        digests(make_paragraphs(range(3))),
        digests(make_paragraphs([777])),
    )
    assert edited.complete and set(created.added) == digests("one line")
    assert (
        edited.likeness,
        created.likeness,
        incomplete.likeness,
        incomplete.complete,
    ) == (497 / 501, 0, None, False)


def test_fingerprints_depend_on_the_set_of_paragraphs(spark):
    a, b = generate_text(10, 1), generate_text(10, 2)
    same, different = compare_pairs(
        spark, [(f"{a}\n{b}", f" {b}\r\n\n{a}\n{a}"), (a, a + ".")]
    ).collect()
    assert (
        same.old_fingerprint == same.new_fingerprint
        and different.old_fingerprint != different.new_fingerprint
    )


def test_handles_edge_case_rows(spark):
    extra_columns = {
        "half": F.left("text", F.lit(300)),
        "none": F.lit(None).cast("string"),
        "Half_Change": F.lit("extra"),
    }
    docs = make_documents_df(spark, make_edge_case_rows(), clashing=True).withColumns(
        extra_columns
    )
    rows = compare_versions(docs, "text", ["half", "none"]).collect()
    assert len(rows) == len(make_edge_case_rows()) and {
        row.digests for row in rows
    } == {"extra"}
    for row in rows:
        assert_exact(row.text, row.half, row.half_change)
        assert_exact(row.text, None, row.none_change)
    assert compare_versions(docs.limit(0), "text", ["half"]).collect() == []
