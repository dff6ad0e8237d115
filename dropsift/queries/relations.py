"""Queries on relationships between domains: name similarity, backlinks and ownership."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import details, links, lookalikes, similarity
from dropsift.queries.common import FIRST_LABEL_SQL, IS_SHORTLISTED_SQL
from dropsift.sources.inputs import read_table

# DuckDB's levenshtein counts bytes, so explicitly check for an edit distance of 1 over code points.
LOOKALIKES_OF_TAKEN_SQL = f"""
WITH gaps AS (
    SELECT *, label[:cut] AS head, label[cut + 1 + width:] AS tail
    FROM (SELECT *, unnest([0, 1]) AS width
          FROM (SELECT *, {FIRST_LABEL_SQL} AS label, unnest(range(length(label) + 1)) AS cut FROM dev_domains)))
SELECT DISTINCT wanted.name, taken.name AS taken_name
FROM (FROM gaps WHERE {IS_SHORTLISTED_SQL}) wanted JOIN (FROM gaps WHERE NOT valid) taken USING (head, tail)
WHERE wanted.label <> taken.label"""


def lookalikes_of_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortlisted domains whose first label is at edit distance 1 from that of a taken domain."""
    return lookalikes.find_lookalikes_of_taken(
        read_table(spark, data_dir, "dev_domains")
    )


def lookalike_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored names into clusters of typo variants."""
    return lookalikes.cluster_lookalikes(read_table(spark, data_dir, "dev_domains"))


def approx_similar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored domain labels with high string similarity."""
    return similarity.find_similar_labels(read_table(spark, data_dir, "dev_domains"))


BACKLINK_PROFILE_SQL = """
SELECT target.name, count(DISTINCT source_name) AS sources,
       count(DISTINCT source_name) FILTER (nofollow IS NOT true) AS followed_sources,
       count(DISTINCT source_name) FILTER (source.censored) AS censored_sources, max(seen_on) AS last_seen
FROM dev_domains target
LEFT JOIN (FROM backlinks WHERE source_name <> target_name) ON target_name = target.name
LEFT JOIN dev_domains source ON source.name = source_name
GROUP BY target.name"""


def backlink_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate backlink metrics for each stored domain."""
    return links.backlink_profile(
        read_table(spark, data_dir, "dev_domains"),
        read_table(spark, data_dir, "backlinks"),
    )


def link_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the backlink graph."""
    return links.compute_page_rank(read_table(spark, data_dir, "backlinks"))


def owner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains that are transitively connected by shared registration contacts."""
    return details.cluster_by_owner(read_table(spark, data_dir, "domain_details"))
