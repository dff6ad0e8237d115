"""Models that estimate a domain's value and its risk of being registered."""

from itertools import permutations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.models.learner import Learner
from dropsift.operators.availability import get_latest_verdicts
from dropsift.operators.details import get_latest_details
from dropsift.schemas import TARGET_TLDS

_RANK_INPUTS = ("backlink_count", "traffic_rank", "whois_birth", "archive_years")


class PageRankEstimate(Learner):
    """Estimates a domain's rank from its backlinks, traffic and age using single-pass least squares."""

    output = "predicted_rank"
    model_class = LinearRegressionModel
    feature_count = len(_RANK_INPUTS) * (len(_RANK_INPUTS) + 1)
    labels = (0,)

    @staticmethod
    def examples(domains: DataFrame, details: DataFrame) -> DataFrame:
        """Inner-join stored names to their latest details, using the stored rank as the label."""
        labelled = domains.select(
            "name", F.col("page_rank").cast("double").alias("label")
        )
        return labelled.join(get_latest_details(details, *_RANK_INPUTS), "name")

    def featurize(self, df: DataFrame) -> DataFrame:
        backlinks, traffic, birth_year, archive_years = (
            F.when(F.col(name) >= 0, F.col(name)) for name in _RANK_INPUTS
        )
        # Center each input on a typical value, and clamp years to the age of the web.
        centered = [
            F.log1p(backlinks) - 3,
            F.log1p(traffic) - 15,
            _clamp(birth_year - 2015, -30, 30),
            _clamp(archive_years - 5, -5, 40),
        ]
        imputed = [F.zeroifnull(value).cast("double") for value in centered]
        missing_flags = [value.isNull().cast("double") for value in centered]
        # Interaction terms let the other inputs carry more weight when one is missing.
        interactions = [
            imputed[i] * missing_flags[j]
            for i, j in permutations(range(len(centered)), 2)
        ]
        return df.withColumn(
            "features",
            array_to_vector(F.array(*imputed, *missing_flags, *interactions)),
        )

    def estimator(self) -> LinearRegression:
        return LinearRegression(solver="normal", regParam=1e-3)

    def prediction(self) -> Column:
        return F.col("prediction")


class TakenRisk(Learner):
    """Predicts the probability that someone else registers a domain, from its rank and lexical features."""

    output = "risk"
    model_class = LogisticRegressionModel
    feature_count = 5 + len(TARGET_TLDS)
    labels = (0, 1)

    @staticmethod
    def examples(domains: DataFrame, checks: DataFrame) -> DataFrame:
        """Return each stored name and rank, labelled by its latest successful check: 1 if taken, 0 if available."""
        labels = get_latest_verdicts(checks).select(
            "name", (~F.col("available")).cast("int").alias("label")
        )
        return domains.select("name", "page_rank").join(labels, "name", "left")

    def featurize(self, df: DataFrame) -> DataFrame:
        name = F.col("name")
        features = [
            F.zeroifnull(_clamp(F.col("page_rank"), 0, 10)),
            F.isnull("page_rank"),
            F.least(F.length(F.substring_index(name, ".", 1)), F.lit(40)),
            name.contains("-"),
            name.rlike("[0-9]"),
            *(name.endswith(tld) for tld in TARGET_TLDS),
        ]
        return df.withColumn(
            "features",
            array_to_vector(F.array(*(value.cast("double") for value in features))),
        )

    def estimator(self) -> LogisticRegression:
        return LogisticRegression(regParam=1e-3, tol=1e-4)

    def prediction(self) -> Column:
        return vector_to_array(F.col("probability"))[1]


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
