from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelake.ml import queries, tuning
from carelake.ml.classifiers import classify_knn
from carelake.ml.features import FeatureSet
from carelake.ml.learners import (
    MAX_DEPTH,
    BoostedTrees,
    Forest,
    GaussianNaiveBayes,
    Logistic,
    Tree,
)
from carelake.ml.model import RiskModel
from carelake.ml.screenings import DIABETES_FEATURES, read_screenings
from carelake.ml.training import (
    TrainingSet,
    is_training_row,
    partition_deterministically,
    split_examples,
)
from tests.by_hand import roc_auc

FAST_LEARNERS = {
    "boosted": BoostedTrees(stages=3),
    "logistic": Logistic(),
    "naive_bayes": GaussianNaiveBayes(),
}


@pytest.fixture(scope="module")
def source(spark, screenings):
    return read_screenings(spark, screenings.folder)


@pytest.fixture(scope="module")
def split(source):
    return split_examples(DIABETES_FEATURES.labelled(source), 42)


@pytest.fixture(scope="module")
def training(split):
    return TrainingSet.of(split.where(is_training_row()), DIABETES_FEATURES)


def _assert_beats_hba1c_baseline(
    scores: pd.DataFrame, score_col: str, screenings, margin: float = 0.0
) -> None:
    test_scores = scores[scores["split"] == "test"]
    assert (
        scores["label"].to_dict() == screenings.labels.to_dict()
        and scores[score_col].between(0, 1).all()
    )
    assert (
        roc_auc(test_scores["label"], test_scores[score_col])
        >= screenings.baseline_area(test_scores.index) - margin
    )


def test_logistic_regression_converges_to_reference_solution(run, screenings):
    fitted = run(queries.logistic_fit, "term")
    reference = screenings.logistic
    coefficients = fitted.loc[[*DIABETES_FEATURES.names, "intercept"], "coefficient"]
    np.testing.assert_allclose(
        coefficients, [*reference.coefficients, reference.intercept], atol=1e-3
    )
    np.testing.assert_allclose(fitted["odds_ratio"], np.exp(fitted["coefficient"]))


def test_class_weighted_forest_recall_is_at_least_clinical_rule_recall(run, screenings):
    scores = run(queries.weighted_forest)
    _assert_beats_hba1c_baseline(scores, "probability", screenings, margin=0.02)
    train_rows = scores[scores["split"] == "train"]
    test_positives = scores.query("split == 'test' and label == 1")
    np.testing.assert_allclose(
        train_rows.groupby("label")["class_weight"].sum(), len(train_rows) / 2
    )
    assert (
        test_positives["prediction"].mean()
        >= (screenings.labelled.loc[test_positives.index, "hba1c_level"] >= 6.5).mean()
    )


def test_boosted_trees_beat_hba1c_baseline(run, screenings):
    _assert_beats_hba1c_baseline(run(queries.boosted_trees), "probability", screenings)


def test_knn_votes_match_brute_force(run, screenings):
    votes = run(queries.knn_classify)
    standardize = screenings.logistic.standardize
    assert list(votes.index) == list(screenings.new.index)
    train_vectors = standardize(screenings.labelled)
    for row, vector in zip(votes.itertuples(), standardize(screenings.new)):
        distances = pd.Series(
            np.linalg.norm(train_vectors - vector, axis=1), screenings.labelled.index
        )
        np.testing.assert_allclose(
            distances[row.neighbour_ids], distances.nsmallest(5), atol=1e-9
        )
        assert row.positive_votes == screenings.labels[row.neighbour_ids].sum()
        assert row.prediction == (row.positive_votes >= 3)


def test_feature_importances_sum_to_one_and_agree_on_top_feature(run, screenings):
    importances = run(queries.feature_importance, "feature").loc[
        DIABETES_FEATURES.names
    ]
    magnitudes = np.abs(screenings.logistic.coefficients)
    np.testing.assert_allclose(
        importances["logistic_importance"], magnitudes / magnitudes.sum(), atol=1e-3
    )
    np.testing.assert_allclose(importances.drop(columns="feature_rank").sum(), 1)
    assert importances["logistic_importance"].idxmax() in importances[
        "forest_importance"
    ].nlargest(3)


def test_grid_search_fits_every_candidate_on_every_fold(source, tmp_path, monkeypatch):
    fit_calls, original_fit = [], Forest.fit
    monkeypatch.setattr(
        Forest,
        "fit",
        lambda forest, *args: fit_calls.append(forest) or original_fit(forest, *args),
    )
    tuning.run_grid_search(
        source,
        DIABETES_FEATURES,
        42,
        str(tmp_path),
        {"forest": {"leaf": Forest(2, 0), "deep": Forest(5, 4)}},
    )
    assert Counter(fit_calls) == {Forest(2, 0): 5, Forest(5, 4): 6}


def test_trees_are_limited_only_by_labelled_row_count(spark):
    examples_df = spark.range(120_000).selectExpr(
        "id", "int(id = 0) AS label", "array(double(id < 2), id % 2D) AS values"
    )
    training_set = TrainingSet.of(
        examples_df.where("id % 2 = 0 OR id = 1"),
        FeatureSet("id", "label", ["a", "b"], {}),
    )
    assert (
        Forest().depth == MAX_DEPTH
        and Tree().fit(training_set, 1).getMinWeightFractionPerNode() == 0
    )
    assert (
        training_set.sample(None, 1).count()
        == training_set.sample(60_001, 1).count()
        == 60_001
    )
    assert training_set.sample(6000, 1).count() == pytest.approx(6000, rel=0.05)


def test_training_partitioning_is_independent_of_core_count(spark, monkeypatch):
    def hash_partition_layout(num_cores: int) -> int:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        examples_df = partition_deterministically(
            spark.range(0, 100_000, 1, num_cores)
        ).withColumn("place", F.monotonically_increasing_id())
        return examples_df.select(F.bit_xor(F.xxhash64("id", "place"))).first()[0]

    assert hash_partition_layout(2) == hash_partition_layout(16)


def test_knn_returns_no_neighbours_for_empty_training_set(source, screenings):
    votes = classify_knn(
        DIABETES_FEATURES.labelled(source).limit(0),
        DIABETES_FEATURES.unlabelled(source),
        DIABETES_FEATURES,
    ).collect()
    assert sorted(map(tuple, votes)) == [
        (screening_id, [], 0, 0) for screening_id in screenings.new.index
    ]


def test_grid_search_refits_and_saves_best_model_per_family(
    spark, source, screenings, tmp_path
):
    grid = {
        "tree": {"leaf": Tree(depth=0), "b": Tree(depth=3), "a": Tree(depth=3)},
        "forest": {"5/4": Forest(5, 4)},
    }
    report = (
        tuning.run_grid_search(source, DIABETES_FEATURES, 42, str(tmp_path), grid)
        .toPandas()
        .set_index("setting")
    )
    best = report[report["best"]]
    assert set(best.index) == {"a", "5/4"} and report["test_accuracy"].notna().equals(
        report["best"]
    )
    assert (best["test_accuracy"] > 1 - screenings.labels.mean()).all()
    saved_model = RiskModel.load(spark, f"{tmp_path}/tree")
    assert (
        saved_model.score(DIABETES_FEATURES.labelled(source))
        .select(F.count_distinct("probability"))
        .first()[0]
        > 1
    )
    assert sum(map(len, tuning.STANDARD_GRID.values())) == 24
