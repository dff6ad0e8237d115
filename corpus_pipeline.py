"""Turn raw documents into a training mix: filter by quality, deduplicate, decontaminate, redact and mix.

Each stage takes a session, the output of the previous stage, and the data directory containing the ``labels`` and
``benchmark`` tables. Stages preserve all input columns regardless of name, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <data directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dropsift.llm.decontamination import drop_contaminated
from dropsift.llm.mixing import mix_sources, assign_cyclic_weights
from dropsift.llm.queries import (
    MIN_QUALITY,
    MIX_OPTIONS,
    NEAR_DEDUP_OPTIONS,
    SOURCE_WEIGHTS,
    build_quality_model,
    read_corpus_table,
)
from dropsift.llm.secret_scan import label_by_rules, train_scanner
from dropsift.llm.simhash import drop_near_duplicates
from dropsift.session import build_session
from dropsift.sources.scratch import clear_scratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by quality score. Only the text is scored (null as empty), so duplicates get the same result."""
    return docs.filter(build_quality_model(docs, sf_dir).score("text") >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per SimHash group (smallest id, nulls last). Texts with no words form one group."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_OPTIONS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with 5% or more of their words in benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept, and clean rows are unchanged."""
    return train_scanner(label_by_rules(docs)).redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, numbered in ``copy``. Null counts as a source; duplicates are sampled together."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output, compression="zstd")
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
