"""Models based only on a name's character n-grams. Naive Bayes trains in a single pass at any data size."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.functions.names import character_ngrams
from dropsift.models.learner import Learner
from dropsift.operators.details import get_latest_details
from dropsift.schemas import LANGUAGES

# Leetspeak digits used in obfuscated words, and the letters they replace.
_LEETSPEAK_MAPPING = ("013457", "oieast")


class _SpellingLearner(Learner):
    model_class = NaiveBayesModel
    feature_count = 2**16

    def text(self) -> Column:
        return F.lower("name")

    def featurize(self, df: DataFrame) -> DataFrame:
        texts = df.withColumn("_text", self.text())
        ngrams = texts.withColumn(
            "_grams",
            F.concat(*(character_ngrams(F.col("_text"), size) for size in (2, 3))),
        )
        hashing_tf = HashingTF(
            inputCol="_grams",
            outputCol="features",
            numFeatures=self.feature_count,
            binary=True,
        )
        return hashing_tf.transform(ngrams)

    def estimator(self) -> NaiveBayes:
        return NaiveBayes(smoothing=0.1)


class NameLanguage(_SpellingLearner):
    """Predicts a domain's language from the character bigrams and trigrams of its first DNS label."""

    output = "predicted_language"
    labels = range(len(LANGUAGES))

    @staticmethod
    def examples(details: DataFrame) -> DataFrame:
        """Label each name with the language in its latest snapshot, or null if it is not in ``LANGUAGES``."""
        position = F.array_position(F.lit(list(LANGUAGES)), F.col("domain_language"))
        return get_latest_details(details, "domain_language").select(
            "name", (F.nullifzero(position) - 1).alias("label")
        )

    def text(self) -> Column:
        return F.concat(
            F.lit("^"), F.regexp_extract(super().text(), r"\A(?:www\.)?([^.]*)", 1)
        )

    def prediction(self) -> Column:
        return F.get(F.lit(list(LANGUAGES)), F.col("prediction").cast("int"))


class CensorScore(_SpellingLearner):
    """Scores a name's similarity to previously censored names from 0 to 1, after normalizing leetspeak."""

    output = "score"
    labels = (0, 1)

    @staticmethod
    def examples(domains: DataFrame) -> DataFrame:
        """Label each name with its stored ``censored`` flag."""
        return domains.select("name", F.col("censored").cast("int").alias("label"))

    def text(self) -> Column:
        return F.translate(super().text(), *_LEETSPEAK_MAPPING)

    def prediction(self) -> Column:
        return vector_to_array(F.col("probability"))[1]
