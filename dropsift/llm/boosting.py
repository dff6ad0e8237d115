"""Gradient-boosted trees for binary classification, trained with Spark aggregations and scored as one SQL expression.

Features are small integers. Each tree level takes one aggregation over all examples, which produces a gradient
histogram by node, feature and value. Only these histograms are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.sources.scratch import cached, materialize

# Feature values are clamped to [0, MAX_BIN] to bound the histogram size.
MAX_BIN = 63

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1e-3
_EXAMPLES_PER_TASK = 250_000

Histogram = list[tuple[int, float, float]]


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes rows to ``2n`` if feature <= threshold, else ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_exprs: dict[int, str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        return f"if(`{feature}` > {threshold}, {self.sql(leaf_exprs, 2 * node + 1)}, {self.sql(leaf_exprs, 2 * node)})"

    def leaf(self) -> Column:
        return F.expr(self.sql({node: str(node) for node in self.values}))

    def value(self) -> Column:
        return F.expr(
            self.sql({node: f"{value:.6f}D" for node, value in self.values.items()})
        )


@dataclass(frozen=True)
class BoostedTrees:
    log_odds: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        return 1 / (
            1 + F.exp(-sum((tree.value() for tree in self.trees), F.lit(self.log_odds)))
        )


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit up to ``trees`` trees using Newton steps on the logistic loss, ignoring rows with a null label.

    Null features are treated as 0. Ties in split gain are broken by feature order, then by lowest threshold. With
    no training rows, the model always predicts 0.5.
    """
    bins = [
        F.least(F.greatest(name, F.lit(0)), F.lit(MAX_BIN)).cast("int").alias(name)
        for name in features
    ]
    examples = materialize(
        df.groupBy(*bins).agg(
            F.count_if(label).alias("_yes"), F.count(label).alias("_rows")
        )
    )
    n_groups, n_pos, n_rows = examples.agg(
        F.count("*"), *(F.zeroifnull(F.sum(c)) for c in ("_yes", "_rows"))
    ).first()
    model = BoostedTrees(math.log((n_pos + 1) / (n_rows - n_pos + 1)))
    with cached(examples.coalesce(n_groups // _EXAMPLES_PER_TASK + 1)) as examples:
        for _ in range(trees):
            tree = _grow_tree(
                examples, features, model.probability(), depth, learning_rate
            )
            if not tree.splits:
                break
            model = BoostedTrees(model.log_odds, (*model.trees, tree))
    return model


def _grow_tree(
    examples: DataFrame,
    features: Sequence[str],
    prob: Column,
    depth: int,
    learning_rate: float,
) -> Tree:
    tree = Tree()
    residuals = examples.withColumn("_chance", prob).selectExpr(
        "*",
        "_yes - _rows * _chance AS _residual",
        "_rows * _chance * (1 - _chance) AS _curvature",
    )
    for level in range(depth):
        prev_split_count = len(tree.splits)
        for node, histograms in _compute_histograms(
            residuals, features, tree.leaf(), first_node=2**level
        ).items():
            candidates = [
                (*split, features[i])
                for i in sorted(histograms)
                for split in _find_candidate_splits(histograms[i])
            ]
            if candidates:
                _, threshold, left_step, right_step, feature = max(
                    candidates, key=lambda candidate: candidate[0]
                )
                tree.splits[node] = (feature, threshold)
                tree.values |= {
                    2 * node: learning_rate * left_step,
                    2 * node + 1: learning_rate * right_step,
                }
        if len(tree.splits) == prev_split_count:
            break
    return tree


def _compute_histograms(
    residuals: DataFrame, features: Sequence[str], leaf_id: Column, first_node: int
) -> dict[int, dict[int, Histogram]]:
    """Sum residuals and Hessians by ascending feature value, for each frontier node and feature index."""
    sums = (
        residuals.select(
            leaf_id.alias("node"),
            "_residual",
            "_curvature",
            F.array(*features).alias("bins"),
        )
        .filter(F.col("node") >= first_node)
        .select("*", F.posexplode("bins").alias("feature", "value"))
        .groupBy("node", "feature", "value")
        .agg(F.sum("_residual"), F.sum("_curvature"))
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, *bin_stats in sorted(sums.collect()):
        histograms[node][feature].append(bin_stats)
    return histograms


def _find_candidate_splits(
    histogram: Histogram,
) -> list[tuple[float, int, float, float]]:
    """Return the gain, threshold, and left and right Newton steps of each split with a gain above ``_MIN_GAIN``.

    Gains are rounded so that Spark's floating-point summation order does not affect tie-breaking.
    """
    values, residuals, hessians = zip(*histogram)
    total_resid = sum(residuals)
    total_hess = sum(hessians)
    splits = []
    for lower, upper, left_resid, left_hess in zip(
        values, values[1:], accumulate(residuals), accumulate(hessians)
    ):
        left_step = left_resid / (left_hess + _L2_REGULARIZATION)
        right_step = (total_resid - left_resid) / (
            total_hess - left_hess + _L2_REGULARIZATION
        )
        gain = (
            left_resid * left_step
            + (total_resid - left_resid) * right_step
            - total_resid**2 / (total_hess + _L2_REGULARIZATION)
        )
        if gain > _MIN_GAIN:
            splits.append(
                (float(f"{gain:.8g}"), (lower + upper) // 2, left_step, right_step)
            )
    return splits
