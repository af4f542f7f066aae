"""A binary random forest classifier that trains and predicts using only DataFrame functions.

All trees are trained together, one level per aggregation. Features are small integers, so every
value is a candidate threshold, and only the best split of each node is collected to the driver.
"""

from __future__ import annotations

import json
import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    expr,
    floor,
    from_json,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

# CDF of Poisson(1), used to draw each row's bootstrap sample weight.
_POISSON_CDF = (0.3679, 0.7358, 0.9197, 0.9810, 0.9963)
_NO_SPLIT_THRESHOLD = 2**31 - 1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees as lists. The root is node 1, and node n has children 2n and 2n + 1.

    A row goes right if its feature is above the node's threshold. ``shares`` holds the fraction
    of positive rows in each node.
    """

    depth: int
    features: list[list[int]]
    thresholds: list[list[int]]
    shares: list[list[float]]

    def probability(self, features: Column) -> Column:
        """Average the trees' predictions. ``features`` is read often, so pass a plain column."""
        probs = _large_literal(self.shares, "array<array<double>>")
        votes = transform(
            probs, lambda p, tree: p[self.descend(features, tree, self.depth)]
        )
        return aggregate(votes, lit(0.0), lambda acc, vote: acc + vote) / len(
            self.shares
        )

    def descend(self, features: Column, tree: Column, n_levels: int) -> Column:
        feature_ids = _large_literal(self.features, "array<array<int>>")[tree]
        thresholds = _large_literal(self.thresholds, "array<array<int>>")[tree]
        return aggregate(
            array_repeat(lit(0), n_levels),
            lit(1),
            lambda node, _: 2 * node
            + (features[feature_ids[node]] > thresholds[node]).cast("int"),
        )


def train_forest(
    train_df: DataFrame,
    n_features: int,
    n_trees: int = 24,
    depth: int = 6,
    min_leaf: int = 3,
) -> Forest:
    """Fit a forest to materialized rows with a unique ``number``, ``features`` and ``label``.

    ``label`` is boolean. Each tree uses a bootstrap sample, and each node picks the split with the
    lowest Gini impurity among a random third of the features. Both samples are deterministic, so
    a retried task produces the same counts. If the input is empty, every probability is 0.
    """
    n_nodes = 2 << depth
    forest = Forest(
        depth,
        features=[[0] * n_nodes for _tree in range(n_trees)],
        thresholds=[[_NO_SPLIT_THRESHOLD] * n_nodes for _tree in range(n_trees)],
        shares=[[0.0] * n_nodes for _tree in range(n_trees)],
    )
    draw = pmod(xxhash64("number", "tree"), lit(10_000)) / 10_000
    bagged_df = train_df.withColumn("tree", explode(sequence(lit(0), lit(n_trees - 1))))
    bagged_df = bagged_df.withColumn(
        "weight", sum((draw >= p).cast("int") for p in _POISSON_CDF)
    )

    rng = random.Random(0)
    subset_size = math.ceil(n_features / 3)
    for level in range(depth):
        subsets = [
            [rng.sample(range(n_features), subset_size) for _node in range(2 << level)]
            for _tree in range(n_trees)
        ]
        node = forest.descend(col("features"), col("tree"), level)
        subset = _large_literal(subsets, "array<array<array<int>>>")[col("tree")][
            col("node")
        ]
        node_df = bagged_df.filter("weight > 0").withColumn("node", node)
        for split in _find_best_splits(
            node_df.withColumn("feature", explode(subset)), min_leaf
        ):
            probs = forest.shares[split.tree]
            left_child = 2 * split.node
            probs[left_child] = split.left_share
            if split.right_share is not None:
                forest.features[split.tree][split.node] = split.feature
                forest.thresholds[split.tree][split.node] = split.threshold
                probs[left_child + 1] = split.right_share
    return forest


def _find_best_splits(candidates: DataFrame, min_leaf: int) -> list:
    """Collect each node's best split. If none helps, rows go left and ``right_share`` is null."""
    value = col("features")[col("feature")].alias("value")
    histogram = candidates.groupBy("tree", "node", "feature", value).agg(
        F.sum("weight").alias("n"),
        F.sum(col("weight") * col("label").cast("int")).alias("yes"),
    )
    window = Window.partitionBy("tree", "node", "feature")
    ordered_window = window.orderBy("value")
    n_left = F.sum("n").over(ordered_window)
    pos_left = F.sum("yes").over(ordered_window)
    n_right = F.sum("n").over(window) - n_left
    pos_right = F.sum("yes").over(window) - pos_left
    splits = histogram.withColumns(
        {
            "threshold": floor((col("value") + lead("value").over(ordered_window)) / 2),
            "n_left": n_left,
            "n_right": n_right,
            "left_share": pos_left / n_left,
            "right_share": try_divide(pos_right, n_right),
        }
    )
    impurity = expr(
        "n_left * left_share * (1 - left_share)"
        " + zeroifnull(n_right * right_share * (1 - right_share))"
    )
    valid_splits = splits.filter(
        (least("n_left", "n_right") >= min_leaf) | (col("n_right") == 0)
    )
    sort_key = struct(
        impurity, "n_right", "feature", "threshold", "left_share", "right_share"
    )
    best_splits = valid_splits.groupBy("tree", "node").agg(
        F.min(sort_key).alias("best")
    )
    return best_splits.select("tree", "node", "best.*").collect()


def _large_literal(value: list, dtype: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(value)), dtype)
