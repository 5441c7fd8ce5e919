"""Model-agnostic explanations using local linear surrogates (LIME; Ribeiro, Singh and Guestrin, 2016).

Each example is perturbed with Gaussian noise, the samples are scored, and a proximity-weighted ridge regression is
fitted to the scores. All examples share the same noise, and therefore the same design matrix. Its regularised Gram
matrix is inverted once, so each regression reduces to a few weighted sums that Spark aggregates during scoring.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.ml.explanations import (
    zip_feature_contributions,
    constant,
    repartition_by_id,
)
from carelake.ml.model import RiskModel
from carelake.ml.risk_factors import select_top_factors

_KERNEL_WIDTH = 0.75
_RIDGE_PENALTY = 1.0


def _dot_product(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def generate_perturbations(
    num_features: int, num_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets in standard deviations (a zero offset, then antithetic pairs) and their kernel weights."""
    noise = np.random.default_rng(seed).standard_normal(
        (num_samples // 2, num_features)
    )
    offsets = np.vstack([np.zeros(num_features), noise, -noise])
    return offsets, np.exp(
        -np.square(offsets).sum(axis=1) / (2 * _KERNEL_WIDTH**2 * num_features)
    )


def fit_surrogates(
    model: RiskModel,
    examples: DataFrame,
    seed: int,
    num_samples: int = 1000,
    top_k: int = 10,
) -> DataFrame:
    """Fit a surrogate per example and return one row for each of its `top_k` features by absolute `weight`.

    A weight is the local change in probability per standard deviation of the feature. `local_prediction` is the
    surrogate's prediction for the example, and `fit` is its weighted R-squared on the perturbed samples.
    """
    num_features = len(model.features.names)
    offsets, kernel_weights = generate_perturbations(num_features, num_samples, seed)
    # Antithetic offsets have a weighted mean of zero, which decouples the intercept from the coefficients.
    gram_inverse = np.linalg.inv(
        (offsets.T * kernel_weights) @ offsets + _RIDGE_PENALTY * np.eye(num_features)
    )
    perturbations = [
        {"offset": offset, "closeness": weight}
        for offset, weight in zip(offsets.tolist(), kernel_weights.tolist())
    ]

    noise = constant(
        perturbations, "array<struct<offset array<double>, closeness double>>"
    )
    samples_df = repartition_by_id(examples).select("*", F.inline(noise))
    indexed_stddevs = enumerate(model.scaling.deviations)
    perturbed_values = F.array(
        *(
            F.col("values")[i] + F.col("offset")[i] * stddev
            for i, stddev in indexed_stddevs
        )
    )
    scored_df = model.score(samples_df.withColumn("values", perturbed_values), "score")
    weighted_score = F.col("closeness") * F.col("score")
    sums_df = scored_df.groupBy("id").agg(
        F.max(F.when(F.col("closeness") == 1, F.col("score"))).alias("probability"),
        (F.sum(weighted_score) / float(kernel_weights.sum())).alias("local_prediction"),
        (
            F.sum(weighted_score * F.col("score"))
            - F.sum(weighted_score) ** 2 / float(kernel_weights.sum())
        ).alias("variation"),
        F.array(
            *(F.sum(weighted_score * F.col("offset")[i]) for i in range(num_features))
        ).alias("moments"),
    )
    coefficients = F.transform(
        constant(gram_inverse.tolist(), "array<array<double>>"),
        lambda row: _dot_product(row, "moments"),
    )
    explained_variation = _dot_product(
        "weights", "moments"
    ) + _RIDGE_PENALTY * _dot_product("weights", "weights")
    fitted_df = examples.join(sums_df, "id").withColumn("weights", coefficients)
    ranked_df = fitted_df.withColumn(
        "fit", F.try_divide(explained_variation, "variation")
    ).select(
        "*",
        F.posexplode(
            select_top_factors(
                zip_feature_contributions(model.features.names, "weights"), top_k
            )
        ).alias("position", "factor"),
    )
    return ranked_df.select(
        "id",
        "factor.feature",
        (F.col("position") + 1).alias("weight_rank"),
        F.col("factor.contribution").alias("weight"),
        "factor.feature_value",
        "probability",
        "local_prediction",
        "fit",
    )
