"""Explain model predictions as additive per-feature contributions.

Explained examples keep their `id` and `values` and gain `contributions`, an array in feature order.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.ml.model import RiskModel
from carelake.operators.ordering import rank_small_table
from carelake.runtime import get_target_parallelism


def constant(value: Sequence, data_type: str) -> Column:
    """Return a nested list as a single literal, which is much faster to build and plan than one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def repartition_by_id(examples: DataFrame) -> DataFrame:
    """Repartition by id before exploding, so that each example's rows are scored and aggregated in one task."""
    return examples.select("id", "values").repartition(
        get_target_parallelism(examples.sparkSession), "id"
    )


def explain_linear(model: RiskModel, examples: DataFrame) -> DataFrame:
    """Compute exact contributions to a logistic model's `log_odds`: each coefficient times the feature's z-score."""
    coefficients = constant(model.linear_terms()[0], "array<double>")
    contributions = F.zip_with(
        model.scaling.z_scores(), coefficients, lambda z_score, weight: z_score * weight
    )
    return examples.withColumns(
        {"contributions": contributions, "log_odds": model.log_odds()}
    )


def _sample_permutations(baselines: Sequence[Sequence[float]], seed: int) -> Column:
    """Sample one feature permutation per baseline row and return them as an array of structs.

    `start_<n>` is feature n's baseline value and `turn_<n>` is the 1-based step at which it is replaced. `route` lists
    the feature indices in permutation order, between two sentinels: -1 and the number of features.
    """
    rng = np.random.default_rng(seed)
    num_features = len(baselines[0])
    orders = []
    for index in range(len(baselines)):
        orders.append(
            num_features + 1 - orders[-1]
            if index % 2
            else rng.permutation(num_features) + 1
        )
    fields = {
        f"{name}_{i}": dtype
        for name, dtype in (("start", "double"), ("turn", "int"))
        for i in range(num_features)
    }
    fields["route"] = "array<int>"
    permutations = [
        dict(
            zip(
                fields,
                [
                    *baseline,
                    *order.tolist(),
                    [-1, *np.argsort(order).tolist(), num_features],
                ],
                strict=True,
            )
        )
        for baseline, order in zip(baselines, orders)
    ]
    return constant(
        permutations,
        f"array<struct<{', '.join(f'{name} {dtype}' for name, dtype in fields.items())}>>",
    )


def explain_shapley(
    model: RiskModel, examples: DataFrame, seed: int, permutations_per_row: int = 1
) -> DataFrame:
    """Estimate Shapley values for any model's `probability` by permutation sampling (Strumbelj and Kononenko, 2014).

    Each permutation starts from one of the model's background rows and substitutes the example's features one at a
    time, attributing the change in probability to that feature. Every background row gets the same number of
    permutations, so the contributions sum exactly to the probability minus `base_value`, the mean background score.
    Every second permutation reverses the previous one (antithetic sampling), which cancels much of the sampling error.
    """
    if not model.background:
        raise ValueError(f"The model {model.name!r} has no background sample")
    num_features = len(model.features.names)
    baselines = list(model.background) * permutations_per_row
    step = F.col("step")
    feature_indices = range(num_features)
    steps = (
        repartition_by_id(examples)
        .selectExpr("id", *(f"`values`[{i}] AS own_{i}" for i in feature_indices))
        .select("*", F.inline(_sample_permutations(baselines, seed)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_features))))
    )
    perturbed_values = F.array(
        *(F.expr(f"if(turn_{i} <= step, own_{i}, start_{i})") for i in feature_indices)
    )
    transition_columns = [
        F.get("route", step).alias("changed"),
        F.get("route", step + 1).alias("next"),
    ]
    scored = model.score(
        steps.select("id", perturbed_values.alias("values"), *transition_columns),
        "score",
    )

    # Each score is added to the feature that just changed and subtracted from the next one. Scalar columns and a
    # single sum keep the generated code small enough for the JVM to compile. Fixed-point integers make equal scores
    # cancel exactly.
    scale = 2.0 ** (61 - len(baselines).bit_length())
    sums = scored.groupBy("id", "changed", "next").agg(
        F.sum((F.col("score") * scale).cast("long")).alias("sum")
    )
    signed_sums = sums.selectExpr(
        "id", "stack(2, changed, sum, next, -sum) AS (feature, credit)"
    )
    means = signed_sums.groupBy("id", "feature").agg(
        (F.sum("credit") / (scale * len(baselines))).alias("mean")
    )
    ordered_means = F.sort_array(F.collect_list(F.struct("feature", "mean")))["mean"]
    explained = means.groupBy("id").agg(
        F.slice(ordered_means, 2, num_features).alias("contributions"),
        ordered_means[0].alias("base_value"),
    )
    return model.score(examples.join(explained, "id"))


def zip_feature_contributions(
    feature_names: Sequence[str], contributions_column: str = "contributions"
) -> Column:
    """Return an array of (feature, feature_value, contribution) structs for an explained example."""
    return F.arrays_zip(
        constant(list(feature_names), "array<string>").alias("feature"),
        F.col("values").alias("feature_value"),
        F.col(contributions_column).alias("contribution"),
    )


def summarize_attributions(model: RiskModel, explained: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution.

    Also reports each feature's mean contribution for values above its training mean and for values at or below it.
    """
    exploded = explained.select(
        F.posexplode(zip_feature_contributions(model.features.names)).alias(
            "position", "cell"
        )
    )
    training_mean = constant(list(model.scaling.means), "array<double>")[
        F.col("position")
    ]
    is_above_mean = F.col("cell.feature_value") > training_mean
    contribution = F.col("cell.contribution")
    summary = exploded.groupBy("cell.feature").agg(
        F.count_if(is_above_mean).alias("rows_high"),
        F.avg(F.abs(contribution)).alias("mean_abs"),
        F.avg(F.when(is_above_mean, contribution)).alias("mean_high"),
        F.avg(F.when(~is_above_mean, contribution)).alias("mean_low"),
    )
    return summary.withColumn(
        "feature_rank", rank_small_table(F.desc("mean_abs"), "feature")
    )


def summarize_contributions_by_value(
    feature_names: Sequence[str], explained: DataFrame
) -> DataFrame:
    """Return the example count and the min, mean and max contribution for each feature and value."""
    return (
        explained.select(F.inline(zip_feature_contributions(feature_names)))
        .groupBy("feature", "feature_value")
        .agg(
            F.count("*").alias("n"),
            F.min("contribution").alias("least_contribution"),
            F.avg("contribution").alias("mean_contribution"),
            F.max("contribution").alias("greatest_contribution"),
        )
    )
