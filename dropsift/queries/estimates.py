"""Queries that compute rank statistics and train models to predict unknown domain attributes."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import quantiles
from dropsift.plans.learning import train_model
from dropsift.queries.common import TLD_SQL
from dropsift.sources.inputs import read_table
from dropsift.sources.scratch import new_scratch_folder

APPROX_RANK_QUANTILES_SQL = f"""
SELECT tld, pct, len(ranks) AS names, ranks[ceil(len(ranks) * pct / 100)::BIGINT] AS page_rank
FROM (SELECT {TLD_SQL} AS tld, list(page_rank ORDER BY page_rank) AS ranks, unnest([25, 50, 75, 90, 99]) AS pct
      FROM dev_domains WHERE page_rank > 0 GROUP BY tld)"""


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the stored ranks by TLD."""
    return quantiles.compute_rank_quantiles(read_table(spark, data_dir, "dev_domains"))


def learn_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the rank of each stored domain that has a details record."""
    return train_model(
        spark, "page_rank", data_dir, new_scratch_folder(spark, "model").path
    )


def learn_name_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the language of each name that has a details record."""
    return train_model(
        spark, "name_language", data_dir, new_scratch_folder(spark, "model").path
    )


def learn_taken_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each stored domain's risk of being registered by a third party."""
    return train_model(
        spark, "taken_risk", data_dir, new_scratch_folder(spark, "model").path
    )


def learn_censor_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and score each stored name by its similarity to censored names."""
    return train_model(
        spark, "censor_score", data_dir, new_scratch_folder(spark, "model").path
    )
