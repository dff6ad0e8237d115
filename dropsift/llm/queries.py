"""Queries that run the corpus operators with production settings on the tables in a data directory.

Where a result, or its exactly computable columns, can be expressed in SQL, the DuckDB equivalent follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropsift.llm import secret_scan, url_filter
from dropsift.llm.chunk_dedup import remove_repeated_chunks
from dropsift.llm.columns import WORD_PATTERN, is_held_out
from dropsift.llm.decontamination import WORD as BENCHMARK_WORD
from dropsift.llm.decontamination import find_contamination
from dropsift.llm.lm_scoring import score_documents
from dropsift.llm.mixing import plan_mix, assign_cyclic_weights
from dropsift.llm.quality import QualityModel, train_quality_model
from dropsift.llm.simhash import find_near_duplicate_groups
from dropsift.llm.suffix_dedup import remove_repeated_windows
from dropsift.llm.url_filter import Rule
from dropsift.operators.planning import repartition_small_scan
from dropsift.sources.inputs import require_columns, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}

URL_RULES = (
    Rule("com", "/", blocks=False),
    Rule("example.com", "/en/", blocks=True),
    Rule("www.example.com", "/en/", blocks=False),
    Rule("net", "/es/", blocks=True),
    Rule("net", "/fr/", blocks=True),
)
LANGUAGE_MODEL_FOLDS = 10
QUALITY_FOLDS = 5
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"volume": 1.5, "max_copies": 2}
NEAR_DEDUP_OPTIONS = {"shingle_words": 4, "max_distance": 4}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and cast the columns in ``TABLE_SCHEMAS``. ``item_id`` is not cast because benchmark id formats vary."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    df = spark.read.parquet(
        require_columns(spark, table_path(data_dir, table), schema).pattern
    ).select(schema.names)
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(field.dataType)
            for field in schema
            if field.name != "item_id"
        }
    )


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` using the labels in ``data_dir`` that are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate(coalesce({text_expr}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under attention and unigram models trained on 90% of the documents."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        is_held_out(LANGUAGE_MODEL_FOLDS),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. A tree model trained on rule-labelled pages classifies the rest."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


FITTING_URL_RULES_SQL = f"""
WITH rules(rule_host, rule_path) AS (VALUES {", ".join(str(rule[:2]) for rule in URL_RULES)}),
parsed AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-gram matches with benchmark items, and summarize the matched items."""
    contamination_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '{BENCHMARK_WORD}') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_ascii_lower_sql("text")}, '{BENCHMARK_WORD}') AS words FROM benchmark),
probes AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM probes)),
covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM stretches JOIN probes USING (width, passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a mix 1.5 times the corpus size, with at most two copies each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)
    sampled_words = F.col("size") * F.col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


SOURCE_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           {list(SOURCE_WEIGHTS)}[(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, and return counts and a hash of the remaining text."""
    return remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of chunks, and return each document's remaining text and removed byte spans."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
        "text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), **NEAR_DEDUP_OPTIONS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and pass/fail prediction from a model trained on an 80% label split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = build_quality_model(docs, data_dir).score("text")
    scored_df = repartition_small_scan(docs).select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts per rule, a hash of rule matches, and all rule and model spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanner = secret_scan.train_scanner(secret_scan.label_by_rules(docs))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    return (
        repartition_small_scan(docs)
        .select("doc_id", scanner.findings("text", whole_matches=True).alias("found"))
        .select(
            "doc_id",
            *(
                F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
                for kind in secret_scan.RULES
            ),
            F.sha2(
                _format_spans(
                    filter_findings(*secret_scan.RULES), "kind", "start", "end"
                ),
                256,
            ).alias("base_sha256"),
            _format_spans(F.col("found"), "kind", "start", "end").alias("spans"),
        )
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
