import numpy as np
import pytest

from carelake.defaults import SEED
from carelake.ml import queries
from carelake.ml.features import FeatureSet
from carelake.ml.learners import Logistic, Tree
from carelake.ml.model import RiskModel
from carelake.ml.quartile_surrogates import Bins, sample_perturbations, explain_by_bins
from carelake.ml.screenings import DIABETES_FEATURES, read_screenings
from carelake.ml.training import TrainingSet
from tests.support import assert_rows


@pytest.fixture(scope="module")
def labelled(spark, screenings):
    return DIABETES_FEATURES.labelled(read_screenings(spark, screenings.folder))


@pytest.fixture(scope="module")
def copies(labelled):
    return sample_perturbations(DIABETES_FEATURES, labelled, 5000, SEED)


def _collect_feature_matrix(examples_df) -> np.ndarray:
    return np.array(
        [values for _, values in sorted(examples_df.select("id", "values").collect())]
    )


def _compute_expected_bins(
    training_matrix: np.ndarray, feature_matrix: np.ndarray
) -> np.ndarray:
    quartiles = np.percentile(training_matrix[:, :6], [25, 50, 75], axis=0).T
    numeric_bins = [
        np.searchsorted(np.unique(edges), column)
        for edges, column in zip(quartiles, feature_matrix.T)
    ]
    return np.column_stack(
        [
            *numeric_bins,
            feature_matrix[:, 6:12] @ np.arange(1, 7),
            feature_matrix[:, 12:] @ np.arange(1, 4),
        ]
    )


def test_perturbations_use_only_values_seen_in_training(copies, screenings):
    perturbed_matrix = _collect_feature_matrix(copies)
    training_matrix = screenings.labelled.to_numpy()
    for columns in [*(slice(i, i + 1) for i in range(6)), slice(6, 12), slice(12, 15)]:
        assert set(map(tuple, perturbed_matrix[:, columns])) <= set(
            map(tuple, training_matrix[:, columns])
        )
    np.testing.assert_allclose(
        perturbed_matrix.mean(axis=0),
        training_matrix.mean(axis=0),
        rtol=0.03,
        atol=0.03,
    )


def test_surrogate_weights_match_weighted_ridge_regression(
    run, screenings, labelled, copies
):
    explanations = run(
        queries.quartile_surrogates, "screening_id", "predictor"
    ).unstack()
    model = RiskModel.fit(
        "logistic", Logistic(), TrainingSet.of(labelled, DIABETES_FEATURES), SEED
    )
    scores = np.array(
        [
            score
            for _, score in sorted(
                model.score(copies).select("id", "probability").collect()
            )
        ]
    )
    training_matrix = screenings.labelled.to_numpy()
    num_predictors = len(DIABETES_FEATURES.predictors)
    perturbed_bins = _compute_expected_bins(
        training_matrix, _collect_feature_matrix(copies)
    )
    assert explanations.index.equals(screenings.new.index)
    for (_, actual), instance_bins in list(
        zip(
            explanations.iterrows(),
            _compute_expected_bins(training_matrix, screenings.new.to_numpy()),
        )
    )[::10]:
        design_matrix = np.c_[perturbed_bins == instance_bins, np.ones(len(scores))]
        sqrt_kernel_weights = (
            np.exp(
                -(perturbed_bins != instance_bins).sum(axis=1)
                / (0.75**2 * num_predictors)
            )
            ** 0.25
        )
        augmented_matrix = np.r_[
            design_matrix * sqrt_kernel_weights[:, None],
            np.eye(num_predictors, num_predictors + 1),
        ]
        coefficients = np.linalg.lstsq(
            augmented_matrix,
            np.r_[scores * sqrt_kernel_weights, np.zeros(num_predictors)],
        )[0]
        weights = actual["weight"][DIABETES_FEATURES.predictors].astype(float)
        np.testing.assert_allclose(weights, coefficients[:-1], atol=1e-9)
        assert (
            actual["local_prediction"]["age"] == pytest.approx(coefficients.sum())
            and 0 < actual["fit"]["age"] < 1
        )
        assert actual["weight_rank"][weights.abs().idxmax()] == 1


def test_bins_are_labelled_and_imbalanced_binary_feature_has_two_bins(spark):
    features = FeatureSet("id", "sick", ["dose", "flag"], {"ward": ["east"]})
    select_exprs = [
        "id",
        "int(id > 75) AS sick",
        "id AS dose",
        "int(id > 0) AS flag",
        "if(id % 2 = 0, 'east', 'x') AS ward",
    ]
    examples_df = features.labelled(spark.range(101).selectExpr(*select_exprs))
    assert Bins.fit(features, examples_df).cuts == [[25, 50, 75], [0]]
    model = RiskModel.fit(
        "stump", Tree(depth=1), TrainingSet.of(examples_df, features), 1
    )
    explanations_df = explain_by_bins(
        model, examples_df.where("id IN (0, 50, 99)"), examples_df, 1, copies=500
    ).cache()
    expected_conditions = {
        0: ["dose <= 25", "flag <= 0", "ward = east"],
        50: ["25 < dose <= 50", "flag > 0", "ward = east"],
        99: ["dose > 75", "flag > 0", "ward has another value"],
    }
    assert_rows(
        explanations_df,
        "id condition",
        *(
            (row_id, text)
            for row_id, texts in expected_conditions.items()
            for text in texts
        )
    )
    top_predictors_df = explanations_df.where("weight_rank = 1").selectExpr(
        "id", "predictor", "weight > 0"
    )
    assert_rows(
        top_predictors_df,
        "*",
        (0, "dose", False),
        (50, "dose", False),
        (99, "dose", True),
    )
    explanations_df.unpersist()
