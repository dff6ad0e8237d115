"""Domain metrics derived from observed backlinks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.operators.graph import page_rank
from dropsift.operators.skew import lookup_join


def backlink_profile(domains: DataFrame, backlinks: DataFrame) -> DataFrame:
    """Return each stored name's total, dofollow and censored referring domain counts, and latest backlink date."""
    edges = (
        _drop_self_links(backlinks)
        .groupBy("source_name", F.col("target_name").alias("name"))
        .agg(
            F.bool_or(_is_dofollow()).alias("followed"),
            F.max("seen_on").alias("seen_on"),
        )
    )
    censored = domains.filter("censored").select(
        F.col("name").alias("source_name"), "censored"
    )
    profiles = (
        lookup_join(edges, censored, ["source_name"], "left")
        .groupBy("name")
        .agg(
            F.count("*").alias("sources"),
            F.count_if("followed").alias("followed_sources"),
            F.count_if("censored").alias("censored_sources"),
            F.max("seen_on").alias("last_seen"),
        )
    )
    return domains.select("name").join(profiles, "name", "left").fillna(0)


def compute_page_rank(backlinks: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over dofollow links to cross-check the rank reported by the listing site."""
    dofollow_links = _drop_self_links(backlinks).filter(_is_dofollow())
    return page_rank(dofollow_links.select("source_name", "target_name"), iterations)


def _drop_self_links(backlinks: DataFrame) -> DataFrame:
    return backlinks.filter(F.col("source_name") != F.col("target_name"))


def _is_dofollow() -> Column:
    return F.isnull("nofollow") | ~F.col("nofollow")
