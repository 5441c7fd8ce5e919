"""Hyperparameter tuning for each model family, based on cross-validated accuracy."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from carelake.ml.cross_validation import Folds, accuracy
from carelake.ml.features import FeatureSet
from carelake.ml.learners import MAX_DEPTH, Forest, Learner, Tree
from carelake.ml.model import RiskModel, sample_background
from carelake.ml.support_vectors import KERNELS, SupportVectors
from carelake.ml.training import TrainingSet, is_training_row, split_examples
from carelake.runtime import run_concurrently
from carelake.sources.tables import create_small_dataframe

# Learners keyed by model family, then by hyperparameter setting.
Grid = Mapping[str, Mapping[str, Learner]]

_DEPTHS = {"10": 10, "20": 20, "none": MAX_DEPTH}

STANDARD_GRID: Grid = {
    "forest": {
        f"{num_trees}/{name}": Forest(num_trees, depth)
        for num_trees in (50, 100, 200)
        for name, depth in _DEPTHS.items()
    },
    "svm": {
        f"{kernel}/{cost}": SupportVectors(kernel, cost)
        for kernel in KERNELS
        for cost in (0.1, 1, 10)
    },
    "tree": {
        f"{impurity}/{name}": Tree(impurity, depth)
        for impurity in ("gini", "entropy")
        for name, depth in _DEPTHS.items()
    },
}


def run_grid_search(
    df: DataFrame,
    features: FeatureSet,
    seed: int,
    output_dir: str,
    grid: Grid = STANDARD_GRID,
    test_fraction: float = 0.3,
) -> DataFrame:
    """Cross-validate all candidates on the same folds and return one row per candidate with its accuracy.

    Each family's `best` candidate is refitted on the full training set (ignoring `max_rows`), evaluated on the test
    set, and saved with its scaling to `<output_dir>/<family>`. Ties go to the setting whose name sorts first.
    """
    spark = df.sparkSession
    split_df = split_examples(features.labelled(df), seed, test_fraction)
    train_df = split_df.where(is_training_row())
    candidates = {
        (family, setting): learner
        for family in grid
        for setting, learner in grid[family].items()
    }
    cv_accuracies = Folds(train_df, features, seed).mean_accuracies(candidates)
    best_settings = {
        family: min(
            grid[family], key=lambda setting: (-cv_accuracies[family, setting], setting)
        )
        for family in grid
    }
    training_set = replace(TrainingSet.of(train_df, features), whole=True)
    background = sample_background(train_df, seed)

    def refit_and_evaluate(family: str) -> float:
        model = RiskModel.fit(
            f"{family} {best_settings[family]}",
            grid[family][best_settings[family]],
            training_set,
            seed,
        )
        replace(model, background=background).save(spark, f"{output_dir}/{family}")
        return (
            model.score(split_df.where(~is_training_row()))
            .agg(accuracy("probability"))
            .first()[0]
        )

    test_accuracies = run_concurrently(
        spark,
        {
            (family, best_settings[family]): partial(refit_and_evaluate, family)
            for family in grid
        },
    )
    rows = [
        (*key, score, key in test_accuracies, test_accuracies.get(key))
        for key, score in cv_accuracies.items()
    ]
    schema = "family string, setting string, cv_accuracy double, best boolean, test_accuracy double"
    return create_small_dataframe(spark, rows, schema)
