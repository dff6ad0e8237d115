"""Jobs that train a model on the tables in a data directory and score new data with it."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.models.learner import Learner
from dropsift.models.spelling import CensorScore, NameLanguage
from dropsift.models.value import PageRankEstimate, TakenRisk
from dropsift.sources.inputs import read_table
from dropsift.sources.scratch import materialize

# Maps each model kind to its learner class and input tables.
MODELS = {
    "page_rank": (PageRankEstimate, ("dev_domains", "domain_details")),
    "name_language": (NameLanguage, ("domain_details",)),
    "taken_risk": (TakenRisk, ("dev_domains", "availability_checks")),
    "censor_score": (CensorScore, ("dev_domains",)),
}


def train_model(spark: SparkSession, kind: str, data_dir: str, model: str) -> DataFrame:
    """Train a model, save it to a new directory, and return each name's dataset split and prediction."""
    learner, examples = _load_learner_and_examples(spark, kind, data_dir)
    return learner.learn(materialize(examples), model)


def apply_model(spark: SparkSession, kind: str, data_dir: str, model: str) -> DataFrame:
    """Return a saved model's prediction for each name, without retraining."""
    learner, examples = _load_learner_and_examples(spark, kind, data_dir)
    return learner.score(examples, model).select("name", learner.output)


def _load_learner_and_examples(
    spark: SparkSession, kind: str, data_dir: str
) -> tuple[Learner, DataFrame]:
    if kind not in MODELS:
        raise ValueError(
            f"The kind of model is one of {', '.join(MODELS)}, not {kind!r}"
        )
    learner_cls, tables = MODELS[kind]
    return learner_cls(), learner_cls.examples(
        *(read_table(spark, data_dir, table) for table in tables)
    )
