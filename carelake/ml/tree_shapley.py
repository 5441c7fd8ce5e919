"""Exact Shapley values for trees and forests (interventional TreeSHAP), computed from a table of leaf paths.

The value of a feature coalition is the mean probability over hybrid rows: background rows with those features replaced
by the example's. A forest is a sum of leaves, and each leaf's Shapley values have a closed form (Lundberg et al., 2020).
A hybrid row reaches a leaf if and only if the coalition includes every feature whose path condition the background row
fails, and none whose condition the example fails. The leaf's Shapley values therefore depend only on those two bitmasks
of failed conditions. They are computed once per distinct bitmask, then joined to the examples and summed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.ml.explanations import constant, repartition_by_id
from carelake.ml.features import Scaling
from carelake.operators.joins import broadcast_if_small
from carelake.runtime import materialize_with_metrics


class _LeafPaths:
    """Leaf paths prepared for joining to examples and evaluating their conditions."""

    def __init__(self, paths: DataFrame, scaling: Scaling):
        self._scaling = scaling
        self.longest = paths.agg(F.max(F.size("conditions"))).first()[0]
        first_feature = F.zeroifnull(F.get("conditions.feature", 0))
        self._paths = broadcast_if_small(
            paths.withColumn("first_feature", first_feature)
        )

    def patterns(self, examples: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return one row per example and `leaf`, with a `missed` bitmask of the conditions the example fails."""

        def failure_bit(index: int) -> Column:
            condition = F.get("conditions", index)
            value = F.col("scaled")[condition["feature"]]
            return F.when(
                (value <= condition["low"]) | (value > condition["high"]), 1 << index
            ).otherwise(0)

        join_key = F.explode(
            F.sequence(F.lit(0), F.lit(len(self._scaling.means) - 1))
        ).alias("first_feature")
        exploded_df = examples.select(
            *passthrough_columns, self._scaling.z_scores().alias("scaled")
        ).select("*", join_key)
        failure_mask = sum(map(failure_bit, range(self.longest)), F.lit(0))
        return exploded_df.join(self._paths, "first_feature").select(
            *passthrough_columns, "leaf", failure_mask.alias("missed")
        )


def _compute_leaf_contributions(
    example_masks_df: DataFrame,
    background_masks_df: DataFrame,
    paths: DataFrame,
    max_conditions: int,
    num_features: int,
) -> DataFrame:
    """Per leaf and example bitmask, compute the feature contributions (`effects`) and the leaf's output (`reached`)."""
    background_mask = F.col("background_missed")
    example_mask = F.col("missed")
    factorials = constant(
        [float(math.factorial(n)) for n in range(max_conditions + 1)], "array<double>"
    )
    num_required = F.bit_count(background_mask)
    num_excluded = F.bit_count(example_mask)
    # Weight by the fraction of feature permutations with all required features before all excluded ones. The last
    # required feature adds the leaf value and the first excluded one removes it; within each group, all features
    # are equally likely to be in that position.
    weight = (
        F.col("share")
        * factorials[num_required]
        * factorials[num_excluded]
        / factorials[num_required + num_excluded]
    )

    def condition_credit(index: int) -> Column:
        is_required, is_excluded = (
            F.bit_get(mask, F.lit(index)) == 1
            for mask in (background_mask, example_mask)
        )
        return F.sum(
            F.when(is_required, weight / num_required).when(
                is_excluded, -weight / num_excluded
            )
        )

    def feature_contribution(feature: Column) -> Column:
        index = F.array_position("conditions.feature", feature).cast("int") - 1
        return F.col("worth") * F.zeroifnull(F.get("credits", index))

    reachable_df = example_masks_df.join(background_masks_df, "leaf").where(
        background_mask.bitwiseAND(example_mask) == 0
    )
    credits = (
        F.array(*map(condition_credit, range(max_conditions)))
        .cast("array<double>")
        .alias("credits")
    )
    return (
        reachable_df.groupBy("leaf", "missed")
        .agg(credits)
        .join(paths, "leaf")
        .select(
            "leaf",
            "missed",
            F.transform(
                F.sequence(F.lit(0), F.lit(num_features - 1)), feature_contribution
            ).alias("effects"),
            F.when(example_mask == 0, F.col("worth")).otherwise(0.0).alias("reached"),
        )
    )


def explain_trees(
    paths: DataFrame, scaling: Scaling, examples: DataFrame, background: DataFrame
) -> DataFrame:
    """Add the exact `contributions`, the `base_value` and the `probability` to examples, whose ids must be unique.

    `paths` comes from `extract_leaf_paths`. `background` must be non-empty and have `values` like the examples.
    Compute scales with rows times leaves, but shuffle volume does not if the model is small enough to broadcast.
    """
    background_count = background.count()
    num_features = len(scaling.means)
    if not background_count:
        raise ValueError("There are no background rows")
    leaf_paths = _LeafPaths(paths, scaling)
    partitioned_df = repartition_by_id(examples)
    background_masks_df = leaf_paths.patterns(background).groupBy(
        "leaf", F.col("missed").alias("background_missed")
    )
    background_masks_df = background_masks_df.agg(
        (F.count("*") / background_count).alias("share")
    ).join(paths.select("leaf", "worth"), "leaf")
    base_value = F.sum(
        F.when(F.col("background_missed") == 0, F.col("share") * F.col("worth"))
    )
    background_masks_df, metrics = materialize_with_metrics(
        background_masks_df, mean=base_value
    )

    leaf_contributions_df = _compute_leaf_contributions(
        leaf_paths.patterns(partitioned_df).distinct(),
        background_masks_df.drop("worth"),
        paths,
        leaf_paths.longest,
        num_features,
    )
    matched_df = leaf_paths.patterns(partitioned_df, "id").join(
        broadcast_if_small(leaf_contributions_df), ["leaf", "missed"]
    )
    explained_df = matched_df.groupBy("id").agg(
        F.array(
            *(F.sum(F.col("effects")[feature]) for feature in range(num_features))
        ).alias("contributions"),
        F.lit(metrics["mean"]).alias("base_value"),
        F.sum("reached").alias("probability"),
    )
    return examples.join(explained_df, "id")
