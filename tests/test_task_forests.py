from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from carelake.ml.features import FeatureSet
from carelake.ml.learners import Forest
from carelake.ml.model import RiskModel
from carelake.ml.training import TrainingSet, partition_deterministically
from carelake.ml.tree_tables import read_nodes
from carelake.sources.tables import create_small_dataframe

FEATURES = FeatureSet("id", "label", ["a", "b", "c", "constant"], {})
SAMPLED_FOREST = Forest(trees=12, max_rows=1500)


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(0)
    values = np.c_[rng.normal(size=(3000, 2)), rng.integers(0, 2, 3000), np.ones(3000)]
    labels = (
        values[:, 0] * values[:, 1] + values[:, 2] + rng.normal(size=3000) / 5 > 0.5
    )
    rows = zip(range(3000), labels.astype(int).tolist(), values.tolist())
    return TrainingSet.unscaled(
        partition_deterministically(
            create_small_dataframe(
                spark, rows, "id long, label int, values array<double>"
            )
        ),
        FEATURES,
    )


@pytest.fixture(scope="module")
def model(training):
    return RiskModel.fit("forest", SAMPLED_FOREST, training, 1)


def test_in_task_training_requires_bounded_unweighted_sample(training):
    assert not SAMPLED_FOREST.grows_in_tasks(replace(training, whole=True))
    for overrides in (
        {"max_rows": None},
        {"weight_column": "id"},
        {"part_leaves": 100},
    ):
        assert not replace(SAMPLED_FOREST, **overrides).grows_in_tasks(training)


def test_forest_scores_match_across_repartitioning_reload_and_node_traversal(
    spark, training, model, many_partitions, tmp_path
):
    refitted_model = RiskModel.fit(
        "forest",
        SAMPLED_FOREST,
        replace(training, rows=training.rows.repartition(5)),
        1,
    )
    refitted_model.save(spark, str(tmp_path))
    loaded_model = RiskModel.load(spark, str(tmp_path))
    subset_df = training.rows.where(F.col("id") < 200)
    nodes = {
        (node.tree, node.node): node
        for node in read_nodes(spark, loaded_model, str(tmp_path)).collect()
    }

    def predict_tree(tree_id: int, values: list) -> float:
        node = nodes[tree_id, 0]
        while node.left is not None:
            node = nodes[
                tree_id,
                node.left if values[node.feature] <= node.threshold else node.right,
            ]
        return node.share

    for row in loaded_model.score(model.score(subset_df, "first")).collect():
        expected = np.mean(
            [
                predict_tree(tree_id, row["values"])
                for tree_id in range(SAMPLED_FOREST.trees)
            ]
        )
        assert row.probability == row.first == pytest.approx(expected)
