"""Workarounds for fitting models with PySpark 4.1."""

from pyspark.ml import Estimator, Transformer, classification
from pyspark.sql import DataFrame, SparkSession


def fit(estimator: Estimator, rows: DataFrame) -> Transformer:
    """Fit the estimator and drop the model's training summary.

    The summary references the SparkSession, which can no longer be serialised to a task once it has observed metrics.
    """
    model = estimator.fit(rows)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(
            rows.sparkSession.sparkContext._jvm.scala.Option.empty()
        )
    return model


def compute_bin_boundaries(rows: DataFrame, seed: int) -> list[list[float]]:
    """Return the per-feature bin boundaries that MLlib's trees use for the given rows and seed.

    MLlib computes them from its own internal sample, and PySpark has no API that exposes them.
    """
    jvm = rows.sparkSession.sparkContext._jvm
    tree = classification.DecisionTreeClassifier()

    def scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    points = scala_object("ml.util.DatasetUtils").extractInstances(
        tree._java_obj, rows._jdf, jvm.scala.Option.empty()
    )
    strategy = scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Classification"
    )
    metadata = scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        points, strategy
    )
    splits = scala_object("ml.tree.impl.RandomForest").findSplits(
        points, metadata, seed
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


# PySpark eagerly wraps every tree of a fitted ensemble, which takes thousands of JVM calls. These subclasses defer
# the wrapping until `trees` is accessed.


class _ForestModel(classification.RandomForestClassificationModel):
    trees = property(classification.RandomForestClassificationModel.trees.func)


class _BoostedModel(classification.GBTClassificationModel):
    trees = property(classification.GBTClassificationModel.trees.func)


class RandomForestClassifier(classification.RandomForestClassifier):
    """MLlib's random forest classifier with lazily wrapped trees."""

    def _create_model(self, java_model):
        return _ForestModel(java_model)


class GBTClassifier(classification.GBTClassifier):
    """MLlib's gradient-boosted tree classifier with lazily wrapped trees."""

    def _create_model(self, java_model):
        return _BoostedModel(java_model)


def load_forest(path: str) -> Transformer:
    """Load a saved random forest with lazily wrapped trees."""
    jvm_cls = (
        SparkSession.active().sparkContext._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel
    )
    return _ForestModel(jvm_cls.load(path))
