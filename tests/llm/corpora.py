"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import functions as F

from dropsift.llm.queries import TABLE_SCHEMAS

_SYLLABLES = "ka lo mi ne su tor ben rä vi ço ul em da fi zu 語".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key key_ block start end size rows copies drawn target weight score held_out fingerprint component_id node "
    "words position shingle probe ids lot row_no tally good slots quality sample spans kept repeats high digests"
).split()


def generate_text(num_words: int, seed) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows covering nulls, blanks, very long text, duplicate ids, a duplicate row and extreme ids."""
    shared_text = generate_text(90, "shared")
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, shared_text),
        (5, shared_text),
        (5, generate_text(40, "tie")),
        (6, f"ÄÖ İ\u00a0K \x00 😀 {shared_text.upper()}\r\n{shared_text}"),
        (7, generate_text(60_000, "long")),
        (8, "x" * 70_000),
        (None, shared_text),
        (None, generate_text(30, "no id")),
        (None, None),
        (-(2**63), generate_text(20, "first")),
        (2**63 - 2, generate_text(20, "first")),
    ]


def make_documents_df(spark, rows, clashing: bool = False):
    """Build a documents DataFrame from (id, text[, source]) rows. ``clashing`` adds columns with conflicting names."""
    records = [
        (doc_id, text, None, *(rest or [None]), None if text is None else len(text))
        for doc_id, text, *rest in rows
    ]
    docs = spark.createDataFrame(records, TABLE_SCHEMAS["documents"]).coalesce(3)
    return (
        docs.withColumns(
            {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
        )
        if clashing
        else docs
    )


def tokenize_lowercase(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


def fetch_sql_rows(sql: str, data_dir) -> list[tuple]:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return to_sorted_tuples(connection.execute(sql).fetchall())


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
