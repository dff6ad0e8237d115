"""Find names whose first labels are at edit distance 1: one code point inserted, deleted or substituted.

Two distinct labels are at distance 1 if and only if deleting the same position from both makes them equal, or
deleting a position from one yields the other. These deletion variants serve as join keys, so only near matches are
ever compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsift.functions.names import fingerprint, first_label
from dropsift.operators.availability import filter_taken_domains
from dropsift.operators.graph import with_connected_components
from dropsift.operators.planning import repartition_small_scan
from dropsift.operators.shortlist import valid_domains
from dropsift.operators.skew import lookup_join, salted_join
from dropsift.sources.scratch import materialize


def find_lookalikes_of_taken(domains: DataFrame) -> DataFrame:
    """Return each pair of a shortlisted ``name`` and a ``taken_name`` whose labels are at edit distance 1.

    Labels and their deletion variants are joined by hash. Collisions can only add false positives, which the final
    filter removes.
    """
    shortlisted = _extract_labels(valid_domains(domains))
    taken = _extract_labels(filter_taken_domains(domains))
    shortlisted_keys = _build_deletion_join_keys(shortlisted)
    taken_keys = _build_deletion_join_keys(taken)
    taken_keys = taken_keys.withColumnsRenamed(
        {column: f"taken_{column}" for column in ("node", "position", "deleted")}
    )
    is_substitution = (F.col("position") == F.col("taken_position")) & (
        F.col("deleted") != F.col("taken_deleted")
    )
    is_insertion_or_deletion = (F.col("position") == 0) != (
        F.col("taken_position") == 0
    )
    # The planner estimates one row per label, not per variant, so without the hint it may broadcast a large side.
    pairs = (
        shortlisted_keys.join(taken_keys.hint("merge"), "rest")
        .filter(is_substitution | is_insertion_or_deletion)
        .select("node", "taken_node")
        .distinct()
    )
    taken_names = taken.select(
        F.col("name").alias("taken_name"), F.xxhash64("node").alias("taken_node")
    )
    named_pairs = salted_join(
        pairs, shortlisted.select("name", F.xxhash64("node").alias("node")), "node"
    )
    candidates = salted_join(named_pairs, taken_names, "taken_node").select(
        "name", "taken_name"
    )
    return candidates.filter(
        F.levenshtein(first_label("name"), first_label("taken_name"), 1) == 1
    )


def cluster_lookalikes(domains: DataFrame) -> DataFrame:
    """Cluster names linked by labels within edit distance 1, adding each cluster's minimum label and size."""
    names = _extract_labels(domains)
    labels = materialize(names.groupBy("label", "node").count())

    # One edge from each label to a neighbour is enough to connect all labels that share a deletion variant.
    variant_window = Window.partitionBy("rest").orderBy("position", "node")
    neighbour = F.when(
        F.first("position").over(variant_window) == 0,
        F.first("node").over(variant_window),
    ).when(
        F.lag("position").over(variant_window) == F.col("position"),
        F.lag("node").over(variant_window),
    )
    edges = (
        _generate_deletions(repartition_small_scan(labels))
        .select("node", neighbour.alias("neighbour"))
        .filter("node <> neighbour")
    )

    labels = materialize(with_connected_components(labels, edges))
    clusters = labels.groupBy("component").agg(
        F.min("label").alias("family_label"), F.sum("count").alias("family_size")
    )
    node_clusters = lookup_join(
        labels.select("node", "component"), clusters, ["component"]
    )
    return lookup_join(names, node_clusters, ["node"]).select(
        "name", "family_label", "family_size"
    )


def _extract_labels(domains: DataFrame) -> DataFrame:
    return domains.select("name", first_label("name").alias("label")).withColumn(
        "node", fingerprint(F.col("label"))
    )


def _generate_deletions(labels: DataFrame) -> DataFrame:
    """Generate the single-deletion variants of each label.

    ``rest`` is the fingerprint of the label without the code point ``deleted`` at ``position``. Position 0
    represents the unmodified label.
    """
    label = F.col("label")
    position = F.col("position")
    variant = F.when(position == 0, label).otherwise(
        F.overlay(label, F.lit(""), position, 1)
    )
    deleted = F.when(position > 0, F.ascii(F.substring(label, position, 1)))
    positions = labels.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length(label)))
    )
    return positions.select(
        "node", "position", fingerprint(variant).alias("rest"), deleted.alias("deleted")
    )


def _build_deletion_join_keys(names: DataFrame) -> DataFrame:
    """Return the deletion variants of each distinct label, with ``node`` and ``rest`` hashed."""
    labels = (
        names.select("label").distinct().withColumn("node", fingerprint(F.col("label")))
    )
    hashes = (F.xxhash64(column).alias(column) for column in ("node", "rest"))
    return _generate_deletions(labels).select(*hashes, "position", "deleted")
