"""Spark session setup and the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

START_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column would cost more than the runtime of many small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # JVM case mappings also lowercase non-ASCII letters, and avoid seconds of ICU load time on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``overrides`` and ``spark-submit`` values take precedence over ``SQL_DEFAULTS``."""
    spark = (
        SparkSession.builder.appName("dropsift")
        .config(map={**START_DEFAULTS, **(overrides or {})})
        .getOrCreate()
    )
    current_conf = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in current_conf:
            spark.conf.set(key, value)
    return spark
