"""Model-agnostic explanations from local surrogate models over quartile bins and categories.

This is tabular LIME (Ribeiro, Singh and Guestrin, 2016). Perturbed samples are drawn one predictor at a time from the
values in the training rows, so each is a valid row with exactly one value per category. A sample is encoded by whether
it matches the example's bin for each predictor, and its weight increases with the number of matches. A ridge regression
of the samples' scores on that encoding gives a weight for each of the example's bins.

The samples don't depend on the example, so they are generated and scored only once. Examples in the same bins share a
regression, so one is fitted per distinct combination of bins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.vectors import to_matrix
from carelake.ml.explanations import constant
from carelake.ml.features import FeatureSet
from carelake.ml.model import RiskModel, sample_background
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.quantiles import (
    QUARTILES,
    cumulative_counts,
    quantile,
    value_counts,
)
from carelake.runtime import register_pickle_by_value, get_target_parallelism
from carelake.sources.tables import create_small_dataframe

_KERNEL_WIDTH = 0.75
_RIDGE_PENALTY = 1.0


def _predictor_index_ranges(features: FeatureSet) -> list[tuple[int, int]]:
    """Return the (start, stop) index range of each predictor's features in an example's `values`."""
    widths = [1] * len(features.numbers) + [
        len(values) for values in features.categories.values()
    ]
    return list(pairwise(np.cumsum([0, *widths]).tolist()))


@dataclass(frozen=True)
class Bins:
    """Predictor bins: right-closed intervals between `cuts` if numeric, and one bin per value if categorical."""

    features: FeatureSet
    cuts: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, features: FeatureSet, examples: DataFrame) -> "Bins":
        """Bin each numeric predictor at its exact quartiles over all examples, or between its values if binary."""
        numeric = examples.select(
            F.posexplode(F.slice("values", 1, len(features.numbers))).alias(
                "number", "value"
            )
        )
        quartiles = F.array_distinct(F.array(*map(quantile, QUARTILES.values())))
        cuts = F.when(F.count("*") <= 2, F.array(F.min("value"))).otherwise(quartiles)
        cuts_df = (
            cumulative_counts(value_counts(numeric, ["number"]), ["number"])
            .groupBy("number")
            .agg(cuts)
        )
        return cls(features, [cuts for _, cuts in sorted(cuts_df.collect())])

    def codes(self) -> Column:
        """Return an array of the example's bin index for each predictor."""
        numeric = [
            sum((F.col("values")[i] > cut).cast("int") for cut in cuts)
            for i, cuts in enumerate(self.cuts)
        ]
        ranges = _predictor_index_ranges(self.features)[len(numeric) :]
        categorical = [
            F.array_position(F.slice("values", start + 1, stop - start), 1.0)
            for start, stop in ranges
        ]
        return F.array(*numeric, *categorical).cast("array<int>")

    def conditions(self) -> list[list[str]]:
        """Return a human-readable label for each bin of each predictor."""
        numeric = [
            [
                f"{name} <= {cuts[0]:g}",
                *(f"{low:g} < {name} <= {high:g}" for low, high in pairwise(cuts)),
                f"{name} > {cuts[-1]:g}",
            ]
            for name, cuts in zip(self.features.numbers, self.cuts, strict=True)
        ]
        categorical = [
            [f"{name} has another value", *(f"{name} = {value}" for value in values)]
            for name, values in self.features.categories.items()
        ]
        return numeric + categorical


def sample_perturbations(
    features: FeatureSet, training: DataFrame, count: int, seed: int
) -> DataFrame:
    """Generate `count` synthetic examples by sampling each predictor independently from the training examples."""
    background = np.array(sample_background(training, seed, count))
    if not len(background):
        raise ValueError("There are no training rows to draw from")
    rng = np.random.default_rng(seed)
    rows = np.hstack(
        [
            rng.choice(background[:, start:stop], count)
            for start, stop in _predictor_index_ranges(features)
        ]
    )
    return create_small_dataframe(
        training.sparkSession,
        enumerate(rows.tolist()),
        "id bigint, values array<double>",
    )


def _fit_weighted_ridge(matches: np.ndarray, scores: np.ndarray) -> dict:
    """Fit a kernel-weighted ridge regression of `scores` on the bin `matches`. The intercept is not penalised."""
    num_predictors = matches.shape[1]
    kernel = np.exp(
        -(num_predictors - matches.sum(axis=1))
        / (2 * _KERNEL_WIDTH**2 * num_predictors)
    )
    mean_match = kernel @ matches / kernel.sum()
    mean_score = kernel @ scores / kernel.sum()
    design = matches - mean_match
    target = scores - mean_score
    weighted_design = design.T * kernel
    weights = np.linalg.solve(
        weighted_design @ design + _RIDGE_PENALTY * np.eye(num_predictors),
        weighted_design @ target,
    )
    r_squared = (
        1 - kernel @ (target - design @ weights) ** 2 / (kernel @ target**2)
        if np.ptp(scores)
        else None
    )
    return {
        "weights": weights,
        "local_prediction": mean_score + (1 - mean_match) @ weights,
        "fit": r_squared,
    }


def explain_by_bins(
    model: RiskModel,
    examples: DataFrame,
    training: DataFrame,
    seed: int,
    copies: int = 5000,
    top_n: int = 10,
) -> DataFrame:
    """Return one row for each of an example's `top_n` predictors by absolute `weight`, with ties in predictor order.

    A weight is the difference in class 1 probability between rows that meet the example's `condition` and rows that
    don't. `local_prediction` is the surrogate's prediction for the example, for comparison with the model's
    `probability`, and `fit` is its weighted R-squared on the perturbed samples. `copies` is the number of samples. Both
    the bins and the samples come from the `training` examples.
    """
    samples = sample_perturbations(model.features, training, copies, seed)
    bins = Bins.fit(model.features, training)
    scored = (
        model.score(samples)
        .select("id", bins.codes().alias("codes"), "probability")
        .toArrow()
        .sort_by("id")
    )
    sample_codes = to_matrix(scored["codes"].combine_chunks())
    scores = scored["probability"].to_numpy()

    @F.arrow_udf("weights array<double>, local_prediction double, fit double")
    def fit_surrogates(codes: pa.Array) -> pa.Array:
        dtype = pa.struct(
            {
                "weights": pa.list_(pa.float64()),
                "local_prediction": pa.float64(),
                "fit": pa.float64(),
            }
        )
        return pa.array(
            [
                _fit_weighted_ridge(sample_codes == row, scores)
                for row in to_matrix(codes)
            ],
            dtype,
        )

    binned = examples.select("id", "values", bins.codes().alias("codes"))
    combinations = (
        binned.select("codes")
        .distinct()
        .repartition(get_target_parallelism(examples.sparkSession), "codes")
    )
    surrogates = broadcast_if_small(
        combinations.withColumn("surrogate", fit_surrogates("codes"))
    )

    def build_attribution(weight: Column, index: Column) -> Column:
        return F.struct(
            (-F.abs(weight)).alias("weakness"),
            index.alias("place"),
            constant(model.features.predictors, "array<string>")[index].alias(
                "predictor"
            ),
            constant(bins.conditions(), "array<array<string>>")[index][
                F.col("codes")[index]
            ].alias("condition"),
            weight.alias("weight"),
        )

    top_weights = F.slice(
        F.sort_array(F.transform("surrogate.weights", build_attribution)), 1, top_n
    )
    ranked = lookup_join(model.score(binned), surrogates, ["codes"], "inner").select(
        "*", F.posexplode(top_weights)
    )
    return ranked.select(
        "id",
        "col.predictor",
        (F.col("pos") + 1).alias("weight_rank"),
        "col.condition",
        "col.weight",
        "probability",
        "surrogate.local_prediction",
        "surrogate.fit",
    )


register_pickle_by_value(__name__)
