"""Verify that trees trained on pre-aggregated bin counts match those MLlib trains on the raw rows."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from carelake.ml import learners, mllib
from carelake.ml.features import FeatureSet
from carelake.ml.learners import BoostedTrees
from carelake.ml.model import RiskModel
from carelake.ml.training import TrainingSet, partition_deterministically
from carelake.sources.tables import create_small_dataframe

FEATURES = FeatureSet("id", "label", ["a", "b", "flag", "constant"], {})
# Exceeds the sample size MLlib uses to compute bin boundaries.
NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    total_rows = NUM_ROWS + 2000
    values = np.c_[
        rng.normal(size=(total_rows, 2)),
        rng.integers(0, 2, total_rows),
        np.ones(total_rows),
    ]
    labels = (
        values[:, 0] + values[:, 1] * values[:, 2] + rng.normal(size=total_rows) / 3 > 1
    )
    rows = zip(range(total_rows), labels.astype(int).tolist(), values.tolist())
    return partition_deterministically(
        create_small_dataframe(spark, rows, "id long, label int, values array<double>")
    )


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.of(examples.where(f"id < {NUM_ROWS}"), FEATURES)


def _collect_scores(model: RiskModel, examples) -> np.ndarray:
    return model.score(examples).toArrow().sort_by("id")["probability"].to_numpy()


def test_boosting_on_aggregated_bins_matches_training_on_raw_rows(
    spark, examples, training, monkeypatch, tmp_path
):
    booster = BoostedTrees(stages=4)
    original_fit = mllib.fit
    fit_inputs = []
    baseline_model = RiskModel.fit("boosted", booster, training, 1)
    monkeypatch.setattr(learners, "_FEW_ROWS", 1000)
    monkeypatch.setattr(
        mllib,
        "fit",
        lambda estimator, df: fit_inputs.append(df) or original_fit(estimator, df),
    )
    RiskModel.fit("boosted", booster, training, 1).save(spark, str(tmp_path))
    (aggregated_df,) = fit_inputs
    assert (
        aggregated_df.count() < NUM_ROWS / 3
        and aggregated_df.groupBy().sum("count").first()[0] == NUM_ROWS
    )
    model = RiskModel.load(spark, str(tmp_path))
    np.testing.assert_allclose(
        _collect_scores(model, examples),
        _collect_scores(baseline_model, examples),
        rtol=0,
        atol=1e-12,
    )
