"""Connected components and PageRank. Both checkpoint to shared storage to limit recomputation after executor loss."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize

# Each task processes at most about MAX_TASK_EDGES edges. Fewer than MIN_TASK_EDGES do not justify another task.
MIN_TASK_EDGES = 10_000
MAX_TASK_EDGES = 2_000_000

# A node's outgoing links are split into shards of about this size.
SHARD_LINKS = 500_000

_ITERATIONS_PER_WRITE = 5
_IDLE = -1


def with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node``.

    ``edges`` has two string columns. In each pass, every task contracts the components within its partition,
    leaving a smaller graph of their roots. This repeats until no edges remain.
    """
    mappings = []
    edges = materialize(edges.toDF("a", "b").distinct())
    while edge_count := edges.count():
        roots = materialize(
            _collect_roots_per_node(edges, edge_count, seed=len(mappings))
        )
        first_root = F.get("roots", 0)
        mappings.append(roots.select("node", first_root.alias("component")))
        edges = (
            roots.select(first_root.alias("a"), F.explode("roots").alias("b"))
            .filter("a <> b")
            .distinct()
        )

    # Later passes produce the smallest mappings, so compose those first before joining the large ones.
    merged = None
    for level in [*reversed(mappings), df.withColumn("component", F.col("node"))]:
        if merged is not None:
            level = lookup_join(
                level, merged.toDF("component", "_merged"), ["component"], "left"
            )
            level = level.withColumn(
                "component", F.coalesce("_merged", "component")
            ).drop("_merged")
        merged = level
    return merged


def _collect_roots_per_node(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Return each node's sorted ``roots``, at most one per partition."""
    cores = edges.sparkSession.sparkContext.defaultParallelism
    task_count = max(
        math.ceil(2 * edge_count / MAX_TASK_EDGES),
        min(cores, math.ceil(2 * edge_count / MIN_TASK_EDGES)),
    )
    symmetric_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    # Range partitioning co-locates a node's edges but still splits those of high-degree nodes. Randomizing the
    # node order on every pass shrinks even a long chain by a constant fraction each time.
    return (
        edges.select(F.inline(symmetric_edges))
        .repartitionByRange(task_count, "a", "b")
        .withColumns(
            {
                f"order_{endpoint}": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in "ab"
            }
        )
        .mapInArrow(_find_local_components, "node string, root string")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("root")).alias("roots"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to its root, the lowest-ordered node of its connected component within this partition."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).cast(
        pa.large_string()
    )
    endpoints = endpoints.combine_chunks().dictionary_encode()
    sort_keys = np.empty(len(endpoints.dictionary), np.int64)
    sort_keys[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["order_a"], edges["order_b"]]
    )
    sorted_indices = np.argsort(sort_keys)
    a, b = np.argsort(sorted_indices)[endpoints.indices.to_numpy()].reshape(2, -1)

    root = np.arange(len(sort_keys))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]

    nodes = endpoints.dictionary.take(sorted_indices)
    for batch in pa.table({"node": nodes, "root": nodes.take(root)}).to_batches(
        MIN_TASK_EDGES
    ):
        yield batch.cast(pa.schema({"node": pa.string(), "root": pa.string()}))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``name`` from (source, target) edges. Scores average 1.

    Dangling nodes (those without outgoing edges) distribute their score across all nodes. A virtual node holds their
    mean score and links to every node, so each iteration is a join and a sum, with no separate global aggregation.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(edges.toDF("source", "target").distinct())
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("is_source", "name")
    )
    nodes = materialize(
        endpoints.groupBy("name")
        .agg(F.sum("is_source").alias("degree"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    node_count, dangling_count = nodes.agg(
        F.count("*"), F.count_if(F.col("degree") == 0)
    ).first()
    links = materialize(_build_weighted_links(edges, nodes, node_count, dangling_count))

    # Only the dangling nodes' mean matters until the last iteration, so redirect their inlinks to the virtual node.
    is_dangling = F.col("degree") == 0
    collapsed = links.withColumns(
        {
            "id": F.when(is_dangling, _IDLE).otherwise(F.col("id")),
            "degree": F.when(is_dangling, node_count).otherwise(F.col("degree")),
            "weight": F.col("weight")
            / F.when(is_dangling, max(dangling_count, 1)).otherwise(1),
        }
    )
    collapsed = materialize(
        collapsed.groupBy("source", "shard", "id", "degree").agg(
            F.sum("weight").alias("weight")
        )
    )

    scores = collapsed.select("id", "degree", F.lit(1.0).alias("score")).distinct()
    for iteration in range(1, iterations):
        scores = _propagate_scores(scores, collapsed, damping)
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    return (
        _propagate_scores(scores, links, damping)
        .join(nodes, "id")
        .select("name", "score")
    )


def _build_weighted_links(
    edges: DataFrame, nodes: DataFrame, node_count: int, dangling_count: int
) -> DataFrame:
    """Build links keyed by ``source`` and ``shard``, with the target's ``id``, ``degree`` and transition weight."""
    sources = nodes.toDF("source", "source_degree", "source_id")
    targets = nodes.withColumnRenamed("name", "target")
    real_links = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "source_id",
        "source_degree",
        "id",
        "degree",
        (1 / F.col("source_degree")).alias("weight"),
    )
    # A zero-weight self-loop retains the virtual node when the graph has no dangling nodes.
    virtual_node = (F.lit(_IDLE), F.lit(node_count))
    virtual_links = nodes.select(
        *virtual_node, "id", "degree", F.lit(dangling_count / max(node_count, 1))
    )
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        *virtual_node, *virtual_node, F.lit(0.0)
    )
    shard = F.pmod(F.xxhash64("id"), _shard_count("source_degree"))
    return (
        real_links.union(virtual_links)
        .union(self_loop)
        .select(
            F.col("source_id").alias("source"),
            shard.alias("shard"),
            "id",
            "degree",
            "weight",
        )
    )


def _propagate_scores(scores: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    shards = F.explode(F.sequence(F.lit(0), _shard_count("degree") - 1))
    source_scores = scores.select(
        F.col("id").alias("source"), shards.alias("shard"), "score"
    )
    incoming_score = F.sum(F.col("score") * F.col("weight"))
    return (
        links.join(source_scores, ["source", "shard"])
        .groupBy("id", "degree")
        .agg((1 - damping + damping * incoming_score).alias("score"))
    )


def _shard_count(degree: str) -> Column:
    return F.floor(F.col(degree) / SHARD_LINKS) + 1
