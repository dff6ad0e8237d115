"""Shared model logic: a deterministic train/test split by name, training, persistence and scoring."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.operators.planning import repartition_small_scan
from dropsift.sources.scratch import materialize

# Weight of the all-zero placeholder example added for each label so that fitting succeeds on any input.
_BLANK_WEIGHT = 1e-6


def with_split(examples: DataFrame) -> DataFrame:
    """Add ``split``: ``unlabelled`` for null labels, otherwise ``test`` (25%) or ``train`` (75%) by name hash."""
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.md5("name") < "4", "test")
        .otherwise("train")
    )
    return examples.withColumn("split", split)


class Learner(ABC):
    """A Spark ML model of one domain attribute. Examples have a ``name`` and a nullable numeric ``label``."""

    output: ClassVar[str]
    model_class: ClassVar[type[Model]]
    feature_count: ClassVar[int]
    labels: ClassVar[Sequence[int]]

    @abstractmethod
    def featurize(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. It is computed independently per row, so no fitting is required."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the unfitted estimator."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the output expression, derived from the columns that the model adds."""

    def train(self, examples: DataFrame, path: str) -> Model:
        """Fit a model on the ``train`` split and save it to a new directory."""
        train_df = self.featurize(
            repartition_small_scan(
                with_split(examples).filter(F.col("split") == "train")
            )
        )
        placeholders = examples.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.labels))),
            array_to_vector(F.array_repeat(F.lit(0.0), self.feature_count)),
        )
        weighted = train_df.select(
            "label", "features", F.lit(1.0).alias("weight")
        ).union(placeholders.withColumn("weight", F.lit(_BLANK_WEIGHT)))
        # Each task emits a full vector of partial sums, so limit tasks to the core count. Materialize the features
        # first, or those few long tasks would also compute them, and recompute them after executor loss.
        cores = examples.sparkSession.sparkContext.defaultParallelism
        model = (
            self.estimator()
            .setWeightCol("weight")
            .fit(materialize(weighted).coalesce(cores + 1))
        )
        model.save(path)
        return model

    def score(self, df: DataFrame, model: Model | str) -> DataFrame:
        """Add the prediction column. ``model`` is a fitted model or the path of a saved one."""
        fitted = self.model_class.load(model) if isinstance(model, str) else model
        scored = fitted.transform(self.featurize(repartition_small_scan(df)))
        return scored.select(*df.columns, self.prediction().alias(self.output))

    def learn(self, examples: DataFrame, path: str) -> DataFrame:
        """Train and save a model, and return every name with its split and prediction."""
        return self.score(with_split(examples), self.train(examples, path)).select(
            "name", "split", self.output
        )
