"""Bloom filter jobs that let a crawler identify new names without access to the store."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import sketches
from dropsift.plans.namespaces import open_domains
from dropsift.schemas import DOMAIN_SCANS, NAME_BLOOM_FILTER
from dropsift.sources.inputs import read_parquet


def summarise_names(spark: SparkSession, store: str, summary: str) -> None:
    """Write a Bloom filter of the stored names (about three bytes per name) to a new directory."""
    sketches.build_bloom_filter(open_domains(spark, store)).write.parquet(
        summary, compression="zstd"
    )


def probe_names(spark: SparkSession, summary: str, scans: str) -> DataFrame:
    """Probe a saved Bloom filter to classify scanned names as definitely new or possibly stored."""
    return sketches.probe_bloom_filter(
        read_parquet(spark, scans, DOMAIN_SCANS),
        read_parquet(spark, summary, NAME_BLOOM_FILTER),
    )
