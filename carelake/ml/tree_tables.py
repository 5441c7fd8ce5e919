"""Convert a saved decision tree or random forest into DataFrames of nodes and root-to-leaf path conditions."""

import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.ml.forest_parts import ForestInParts
from carelake.ml.model import RiskModel
from carelake.ml.task_forests import TaskForest, stored_nodes
from carelake.operators.reshape import union_by_name
from carelake.operators.validation import collect_at_most
from carelake.runtime import materialize, materialize_with_metrics

_MAX_LISTED_NODES = 1_000_000


def read_nodes(spark: SparkSession, model: RiskModel, model_dir: str) -> DataFrame:
    """The nodes of the model that is saved in `folder`, which must be a single tree or forest.

    Each has its `tree`, its `node` number (0 for the root) and its weighted `share` of class 1. All but the leaves
    send values of a `feature` up to a `threshold` to the node `left` and others to the node `right`.
    """
    member = model.members[0] if len(model.members) == 1 else None
    stage_glob = f"{model_dir}/members/stages/*"
    if isinstance(member, TaskForest):
        return stored_nodes(spark.read.parquet(f"{stage_glob}/parts"))
    if isinstance(member, DecisionTreeClassificationModel):
        raw_nodes = spark.read.parquet(f"{stage_glob}/data").withColumn(
            "tree", F.lit(0)
        )
    elif isinstance(member, RandomForestClassificationModel):
        raw_nodes = spark.read.parquet(f"{stage_glob}/data").select(
            F.col("treeID").alias("tree"), "nodeData.*"
        )
    elif isinstance(member, ForestInParts):
        part_index = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3)).cast(
            "int"
        )
        tree_id = (
            part_index * max(member.getOrDefault("sizes")) + F.col("treeID")
        ).alias("tree")
        raw_nodes = spark.read.parquet(f"{stage_glob}/parts/*/data").select(
            tree_id, "nodeData.*"
        )
    else:
        raise ValueError(f"The model {model.name!r} is not a single tree or forest")

    negative_weight, positive_weight = (
        F.zeroifnull(F.get("impurityStats", label)) for label in (0, 1)
    )
    split_columns = {
        "feature": F.col("split.featureIndex"),
        "threshold": F.get("split.leftCategoriesOrThreshold", 0),
        "left": F.col("leftChild"),
        "right": F.col("rightChild"),
    }
    return raw_nodes.select(
        "tree",
        F.col("id").alias("node"),
        F.zeroifnull(
            F.try_divide(positive_weight, negative_weight + positive_weight)
        ).alias("share"),
        *(
            F.when(F.col("leftChild") >= 0, column).alias(name)
            for name, column in split_columns.items()
        ),
    )


def _child_with_path(
    child_col: str, lower_bound: Column, upper_bound: Column
) -> Column:
    condition = F.struct("feature", lower_bound.alias("low"), upper_bound.alias("high"))
    return F.struct(
        F.col(child_col).alias("node"), F.array_append("path", condition).alias("path")
    )


def extract_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return one row per `leaf` with its `conditions` and its contribution to a matching row's probability (`worth`).

    Each condition is an interval, `low < feature <= high`, and a leaf has one per feature on its path. Leaves with
    identical conditions are merged. All trees are traversed together, breadth-first, with one join per level.
    """
    roots = nodes.where(F.col("node") == 0)
    level = roots.withColumn(
        "path", F.array().cast("array<struct<feature: int, low: double, high: double>>")
    )
    threshold = F.col("threshold")
    levels = [level]
    has_splits = True
    children = F.array(
        _child_with_path("left", F.lit(-math.inf), threshold),
        _child_with_path("right", threshold, F.lit(math.inf)),
    )
    while has_splits:
        next_level = (
            levels[-1]
            .dropna(subset="left")
            .select("tree", F.inline(children))
            .join(nodes, ["tree", "node"])
        )
        level, metrics = materialize_with_metrics(next_level, splits=F.count("left"))
        levels = [*levels, level]
        has_splits = metrics["splits"]

    path_conditions = (
        union_by_name(levels)
        .where(F.isnull("left"))
        .select("tree", "node", "share", F.inline_outer("path"))
    )
    leaf_keys = ["tree", "node", "share"]
    feature_bounds = path_conditions.groupBy(*leaf_keys, "feature").agg(
        F.max("low").alias("low"), F.min("high").alias("high")
    )
    condition = F.when(F.col("feature").isNotNull(), F.struct("feature", "low", "high"))
    leaves = feature_bounds.groupBy(*leaf_keys).agg(
        F.sort_array(F.collect_list(condition)).alias("conditions")
    )
    merged_leaves = leaves.groupBy("conditions").agg(
        (F.sum("share") / roots.count()).alias("worth")
    )
    return materialize(
        merged_leaves.withColumn("leaf", F.monotonically_increasing_id())
    )


def trees_to_json(nodes: DataFrame, feature_names: Sequence[str]) -> str:
    """Serialize trees to a JSON list. A leaf is its `share`; a split is [feature, threshold, left (<=), right (>)]."""
    nodes_by_id = {
        (row.tree, row.node): row
        for row in collect_at_most(nodes, _MAX_LISTED_NODES, "nodes")
    }

    def build_subtree(tree_id: int, node_id: int) -> float | list:
        node = nodes_by_id[tree_id, node_id]
        if node.left is None:
            return node.share
        return [
            feature_names[node.feature],
            node.threshold,
            build_subtree(tree_id, node.left),
            build_subtree(tree_id, node.right),
        ]

    return json.dumps(
        [
            build_subtree(tree_id, node_id)
            for tree_id, node_id in sorted(nodes_by_id)
            if node_id == 0
        ]
    )
