"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from dropsift.llm import queries
from dropsift.llm.secret_scan import label_by_rules, find_rule_matches, train_scanner
from tests.llm.corpora import make_documents_df, make_edge_case_rows

FAKE_HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
IDENTIFIER_PARTS = "get set user account name value list index build parse request handler config total window stream".split()


def reference_findings(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        (*match.span(), 0)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    findings += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        (["assign", "access", "hex"][kind], start, end)
        for start, end, kind in sorted(findings, key=lambda f: f[::2])
    ]


def random_key(rng):
    alphabet = rng.choice(
        [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits]
    )
    return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))


def random_identifier(rng):
    first, *rest = rng.sample(IDENTIFIER_PARTS, 5)
    return rng.choice(
        [first + "".join(part.title() for part in rest), "_".join([first, *rest])]
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("PassWD: 'abcdefgh'", [("assign", 9, 17)]),
        ("token=1234567 apikey\t=12345678 toKen=12345678 ſecret=12345678", []),
        ("token=secret: 12345678", []),
        (f'"api_key" = "{FAKE_HEX_SECRET}"', [("assign", 13, 53), ("hex", 13, 53)]),
        (
            f"😀 x{FAKE_ACCESS_KEY}y {FAKE_ACCESS_KEY[:15]} {FAKE_HEX_SECRET[:31]} {FAKE_HEX_SECRET.upper()}",
            [("access", 3, 23)],
        ),
    ],
)
def test_rules_match_expected_spans(text, expected):
    assert find_rule_matches(text.replace("toKen", "to\u212aen")) == expected


def test_models_distinguish_unseen_keys_from_identifiers(spark):
    rng = random.Random(0)
    samples = [(random_key(rng), True) for _ in range(300)] + [
        (random_identifier(rng), False) for _ in range(300)
    ]
    edge_cases = [(None, True), ("no label", None), ("", False), ("é ü", True)]
    scanner = train_scanner(
        spark.createDataFrame(samples + edge_cases, "sample string, is_secret boolean")
    )
    assert sum(bool(scanner.scan(f"see {random_key(rng)}.")) for _ in range(500)) >= 490
    assert not any(scanner.scan(random_identifier(rng)) for _ in range(500))


def test_scanner_trained_on_rule_labels_detects_keys_missed_by_rules(spark, sample_dir):
    scanner = train_scanner(
        label_by_rules(queries.read_corpus_table(spark, sample_dir, "documents"))
    )
    rng = random.Random(1)
    assert sum(bool(scanner.scan(random_key(rng))) for _ in range(500)) >= 475
    assert sum(bool(scanner.scan(random_identifier(rng))) for _ in range(500)) <= 10


def test_redacts_secrets_and_handles_edge_case_rows(spark):
    secret_rows = [
        (None, f"é token={FAKE_HEX_SECRET} and {FAKE_ACCESS_KEY}."),
        (9, FAKE_HEX_SECRET),
        (9, FAKE_HEX_SECRET),
    ]
    docs = make_documents_df(spark, make_edge_case_rows() + secret_rows, clashing=True)
    scanner = train_scanner(label_by_rules(docs))
    before = docs.collect()
    after = scanner.redact(docs).collect()
    assert after[:-3] == before[:-3]
    assert [(row.text, row.n_chars) for row in after[-3:]] == [
        ("é token=[REDACTED] and [REDACTED].", 34),
        *[("[REDACTED]", 10)] * 2,
    ]
    assert [len(row[0]) for row in docs.select(scanner.findings("text")).collect()] == [
        0
    ] * len(make_edge_case_rows()) + [3, 1, 1]
    untrained = train_scanner(label_by_rules(docs.limit(0)))
    assert untrained.redact(docs.limit(0)).collect() == [] and untrained.scan(
        FAKE_HEX_SECRET
    ) == [("hex", 0, 40)]


def test_query_matches_reference_regex_findings(spark, sample_dir, sample_texts):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.spans for row in rows)
    for row in rows:
        findings = reference_findings(sample_texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in findings]
        assert row[1:4] == tuple(
            sum(kind == name for kind, *_ in findings)
            for name in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans


def test_query_starts_assignment_spans_at_keyword(spark, tmp_path):
    texts = [
        "😀 PassWD: 'abcdefgh'",
        f'"api_key" = "{FAKE_HEX_SECRET}"',
        f"secret={FAKE_ACCESS_KEY}",
        "password = 1234567",
        None,
    ]
    expected_spans = [
        "assign:2:19",
        "assign:1:53,hex:13:53",
        "assign:0:27,access:7:27",
        "",
        "",
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == expected_spans
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
