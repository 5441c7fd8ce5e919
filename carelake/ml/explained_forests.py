"""Jobs that train a forest with its explanation artifacts and explain the predictions of any saved tree or forest."""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.ml.balancing import balanced_weight
from carelake.ml.explanations import zip_feature_contributions
from carelake.ml.features import FeatureSet
from carelake.ml.learners import SHALLOW_FOREST
from carelake.ml.model import RiskModel, sample_background
from carelake.ml.training import TrainingSet, partition_deterministically
from carelake.ml.tree_shapley import explain_trees
from carelake.ml.tree_tables import extract_leaf_paths, read_nodes
from carelake.runtime import materialize
from carelake.sources.filesystem import Folder
from carelake.sources.tables import create_small_dataframe, write_table


def train_explainable_forest(
    df: DataFrame, features: FeatureSet, seed: int, model_dir: str
) -> RiskModel:
    """Fit a shallow forest with balanced class weights on all labelled rows and save it to a new directory.

    Features are not scaled, so split thresholds stay in their original units. `model_dir` holds the model, its
    background sample, its hyperparameters, and a table of each feature's importance, background mean and background
    standard deviation.
    """
    spark = df.sparkSession
    examples = partition_deterministically(features.labelled(df))
    forest = replace(SHALLOW_FOREST, weight_column="weight")
    training_set = TrainingSet.unscaled(
        examples.withColumn("weight", balanced_weight(examples)), features
    )
    model = replace(
        RiskModel.fit("forest", forest, training_set, seed),
        background=sample_background(examples, seed),
    )

    feature_stats = [
        model.members[0].featureImportances.toArray(),
        np.mean(model.background, 0),
        np.std(model.background, 0),
    ]
    schema = "feature string, importance double, background_mean double, background_deviation double"
    Folder(spark, model_dir).create_file(
        "settings.json", json.dumps({**asdict(forest), "seed": seed})
    )
    write_table(
        create_small_dataframe(spark, zip(features.names, *feature_stats), schema),
        model_dir,
        "features",
    )
    model.save(spark, model_dir)
    return model


@dataclass(frozen=True)
class StoredExplanations:
    """The explanations appended by one run of `explain_saved_trees`."""

    rows: DataFrame
    """Each row's id, `base_value`, `probability` and `factors` (every feature with its value and contribution)."""
    importance: DataFrame
    """Each `feature` with its mean absolute contribution, `mean_abs`."""


def explain_saved_trees(
    df: DataFrame, model_dir: str, output_path: str, background: DataFrame | None = None
) -> StoredExplanations:
    """Compute SHAP values for every usable row with the tree or forest saved in `model_dir`.

    The results are appended to the Parquet table at `output_path`. If `background` is given, its usable rows replace
    the background sample saved with the model.
    """
    spark = df.sparkSession
    model = RiskModel.load(spark, model_dir)
    if background is None:
        background = create_small_dataframe(
            spark, ([values] for values in model.background), "values array<double>"
        )
    else:
        background = background.where(model.features.is_usable()).select(
            model.features.values().alias("values")
        )
    leaf_paths = extract_leaf_paths(read_nodes(spark, model, model_dir))
    shap_df = explain_trees(
        leaf_paths, model.scaling, model.features.usable(df), background
    )
    id_column = F.col("id").alias(model.features.id_column)
    factors = zip_feature_contributions(model.features.names).alias("factors")
    explanations_df = materialize(
        shap_df.select(id_column, "base_value", "probability", factors)
    )
    explanations_df.withColumn("explained_at", F.localtimestamp()).write.parquet(
        output_path, mode="append"
    )
    importance_df = (
        explanations_df.select(F.inline("factors"))
        .groupBy("feature")
        .agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    )
    return StoredExplanations(explanations_df, importance_df)
