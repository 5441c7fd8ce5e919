import json
from dataclasses import replace
from itertools import product
from math import comb

import numpy as np
import pytest

from carelake.ml import queries
from carelake.ml.explained_forests import explain_saved_trees, train_explainable_forest
from carelake.ml.features import FeatureSet
from carelake.ml.learners import Forest, Logistic, Tree
from carelake.ml.model import RiskModel
from carelake.ml.training import TrainingSet
from carelake.ml.tree_tables import read_nodes, trees_to_json
from carelake.sources.tables import read_table, create_small_dataframe
from tests.by_hand import roc_auc

FEATURES = FeatureSet("key", "sick", ["a", "b", "c", "d"], {})
SCHEMA = "key bigint, sick int, a double, b double, c double, d double"


def _predict_probability(
    trees: list, feature_names: list[str], rows: np.ndarray
) -> np.ndarray:
    def predict_node(node) -> np.ndarray:
        if not isinstance(node, list):
            return np.full(rows.shape[:-1], node)
        feature_name, threshold, left, right = node
        return np.where(
            rows[..., feature_names.index(feature_name)] <= threshold,
            predict_node(left),
            predict_node(right),
        )

    return np.mean([predict_node(tree) for tree in trees], axis=0)


def _compute_brute_force_shapley(
    trees: list, feature_names: list[str], row: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute Shapley values by enumerating all subsets of each tree's features, then average over the trees."""
    shapley_values = np.zeros(len(feature_names))
    for tree in trees:
        used_features = [
            i
            for i, name in enumerate(feature_names)
            if json.dumps(name) in json.dumps(tree)
        ]
        coalitions = np.zeros((2 ** len(used_features), len(feature_names)), bool)
        coalitions[:, used_features] = list(
            product([False, True], repeat=len(used_features))
        )
        coalition_values = _predict_probability(
            [tree], feature_names, np.where(coalitions[:, None], row, background)
        ).mean(axis=1)
        weights = np.array(
            [
                1 / (len(used_features) * comb(len(used_features) - 1, size))
                for size in range(len(used_features))
            ]
        )
        for feature in used_features:
            has_feature = coalitions[:, feature]
            shapley_values[feature] += (
                weights[coalitions[~has_feature].sum(axis=1)]
                @ (coalition_values[has_feature] - coalition_values[~has_feature])
                / len(trees)
            )
    return shapley_values


@pytest.fixture(scope="module")
def patients(spark):
    """Return synthetic rows whose label depends on feature interactions."""
    rng = np.random.default_rng(3)
    values = rng.integers(0, 9, (400, 4)) * 1.5
    labels = (
        (values[:, 0] > 5) ^ (values[:, 1] > values[:, 2]) ^ (rng.random(400) < 0.1)
    )
    return create_small_dataframe(
        spark, zip(range(400), labels.astype(int).tolist(), *values.T), SCHEMA
    )


def test_forest_explanations_match_brute_force_shapley(spark, run, screenings):
    result = queries.forest_explanations(spark, screenings.folder).toPandas()
    (trees,), feature_names = map(json.loads, result["forest"].dropna()), list(
        screenings.new.columns
    )
    assert len(trees) == 100 and result[result["forest"].notna()].drop(
        columns="forest"
    ).isna().all(axis=None)
    explanations = (
        result[result["forest"].isna()].set_index(["screening_id", "feature"]).unstack()
    )
    contributions = explanations["contribution"][feature_names].to_numpy()
    probabilities = explanations["probability"]["age"]
    new_rows = screenings.new.to_numpy()
    background = screenings.labelled.loc[
        run(queries.background_sample).index
    ].to_numpy()

    np.testing.assert_array_equal(
        explanations["feature_value"][feature_names], new_rows
    )
    np.testing.assert_allclose(
        probabilities,
        _predict_probability(trees, feature_names, new_rows),
        rtol=0,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        explanations["base_value"],
        _predict_probability(trees, feature_names, background).mean(),
        atol=1e-12,
    )
    np.testing.assert_allclose(
        explanations["base_value"]["age"] + contributions.sum(axis=1),
        probabilities,
        atol=1e-12,
    )
    for row, actual in zip(new_rows[::25], contributions[::25]):
        np.testing.assert_allclose(
            actual,
            _compute_brute_force_shapley(trees, feature_names, row, background),
            rtol=0,
            atol=1e-9,
        )
    auc = roc_auc(
        screenings.labels,
        _predict_probability(trees, feature_names, screenings.labelled.to_numpy()),
    )
    assert auc >= screenings.baseline_area(screenings.labels.index) - 0.02


@pytest.mark.parametrize(
    "learner", [Tree(depth=0), Tree(depth=6), Forest(5, 3, part_leaves=16)], ids=repr
)
def test_explains_saved_tree_models_with_custom_background(
    spark, patients, tmp_path, learner
):
    examples_df = FEATURES.labelled(patients)
    model_dir = str(tmp_path / "model")
    model = RiskModel.fit("trees", learner, TrainingSet.of(examples_df, FEATURES), 1)
    model.save(spark, model_dir)
    explanations = explain_saved_trees(
        patients.where("key < 20"),
        model_dir,
        str(tmp_path / "out"),
        patients.where("key > 350"),
    )

    trees = json.loads(
        trees_to_json(read_nodes(spark, model, model_dir), FEATURES.names)
    )
    scored_rows = sorted(
        model.score(examples_df)
        .select("id", model.scaling.z_scores(), "probability")
        .collect()
    )
    scaled_features = np.array([row[1] for row in scored_rows])
    expected = np.array(
        [
            _compute_brute_force_shapley(
                trees, FEATURES.names, row, scaled_features[351:]
            )
            for row in scaled_features[:20]
        ]
    )
    rows = sorted(explanations.rows.collect())
    assert len(trees) == getattr(learner, "trees", 1)
    np.testing.assert_allclose(
        [[factor.contribution for factor in row.factors] for row in rows],
        expected,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        [row.probability for row in rows],
        [row[2] for row in scored_rows[:20]],
        atol=1e-12,
    )
    assert dict(explanations.importance.collect()) == pytest.approx(
        dict(zip(FEATURES.names, abs(expected).mean(axis=0)))
    )


def test_saved_forest_includes_feature_stats_and_explanations_are_appended(
    spark, patients, tmp_path
):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "out")
    model = train_explainable_forest(patients, FEATURES, 1, model_dir)
    feature_stats = (
        read_table(spark, model_dir, "features")
        .toPandas()
        .set_index("feature")
        .loc[FEATURES.names]
    )
    assert json.loads((tmp_path / "model/settings.json").read_text())["depth"] == 3
    assert (
        feature_stats["importance"].sum() == pytest.approx(1)
        and len(model.background) == 100
    )
    np.testing.assert_allclose(
        feature_stats["background_deviation"], np.std(model.background, axis=0)
    )
    for predicate in ("key < 3", "key < 0", "key > 397"):
        explain_saved_trees(patients.where(predicate), model_dir, output_dir)
    assert sorted(row.key for row in spark.read.parquet(output_dir).collect()) == [
        0,
        1,
        2,
        398,
        399,
    ]


def test_read_nodes_rejects_non_tree_models(spark, patients, tmp_path):
    model = RiskModel.fit(
        "linear", Logistic(), TrainingSet.of(FEATURES.labelled(patients), FEATURES), 1
    )
    with pytest.raises(ValueError, match="not a single tree or forest"):
        read_nodes(spark, model, str(tmp_path))
