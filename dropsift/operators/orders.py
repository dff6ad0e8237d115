"""Build registrar orders from the shortlist."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsift.functions.ascii_names import ascii_name
from dropsift.operators.availability import get_latest_verdicts
from dropsift.operators.shortlist import valid_domains
from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize


def get_order_outcomes(domains: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each shortlisted ``name`` with its ``ascii_name`` and order ``outcome``.

    In order of precedence, the outcomes are ``malformed``, ``unchecked``, ``taken`` (according to the latest answered
    check), ``duplicate`` and ``ordered``. Among available names with the same ASCII form, the highest ranked is
    ordered and the rest are duplicates. Ties go to the name that sorts first.
    """

    @F.arrow_udf("string")
    def to_ascii_udf(names: pa.Array) -> pa.Array:
        return pa.array(map(ascii_name, names.to_pylist()), pa.string())

    shortlisted = valid_domains(domains).withColumn("ascii_name", to_ascii_udf("name"))
    shortlisted = materialize(
        shortlisted.join(
            get_latest_verdicts(checks).select("name", "available"), "name", "left"
        )
    )
    top_ranked_name = F.min(F.struct(-F.col("page_rank"), "name"))["name"]
    preferred_names = (
        shortlisted.filter("available")
        .groupBy("ascii_name")
        .agg(top_ranked_name.alias("first"))
    )
    outcome = (
        F.when(F.isnull("ascii_name"), "malformed")
        .when(F.isnull("available"), "unchecked")
        .when(~F.col("available"), "taken")
        .when(F.col("name") != F.col("first"), "duplicate")
        .otherwise("ordered")
    )
    return lookup_join(shortlisted, preferred_names, ["ascii_name"], "left").select(
        "name", "ascii_name", outcome.alias("outcome")
    )
