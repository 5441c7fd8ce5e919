"""Feature selection: rank features by how well they predict the label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.ml.features import FeatureSet
from carelake.ml.learners import SHALLOW_FOREST, Logistic
from carelake.ml.model import fit_all
from carelake.ml.training import TrainingSet
from carelake.operators.ordering import rank_small_table
from carelake.sources.tables import create_small_dataframe

_NEGLIGIBLE_P_VALUE = 1e-100


def _f_test_p_value(f_score: Column, dof: Column) -> Column:
    """Compute P(F > f_score) with 1 and `dof` degrees of freedom, using the Commons Math library bundled with Spark."""
    beta_method = [
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
    ]
    return F.java_method(*beta_method, dof / (dof + f_score), dof / 2, F.lit(0.5)).cast(
        "double"
    )


def rank_by_anova(examples: DataFrame, features: FeatureSet, keep: int) -> DataFrame:
    """Rank features by two-class ANOVA F statistic, with p-values, and flag the top `keep` as selected."""
    ss_within = F.when(
        F.min("value") < F.max("value"), F.var_pop("value") * F.count("*")
    )
    class_stats_df = (
        examples.select("label", F.posexplode("values").alias("position", "value"))
        .groupBy("position", "label")
        .agg(
            F.count("*").cast("double").alias("n"),
            F.avg("value").alias("mean"),
            ss_within.alias("within"),
        )
    )
    ss_between = (
        F.min("n") * F.max("n") / F.sum("n") * (F.max("mean") - F.min("mean")) ** 2
    )
    scores_df = class_stats_df.groupBy("position").agg(
        (F.sum("n") - 2).alias("freedom"),
        F.when(
            F.count("*") == 2, ss_between * (F.sum("n") - 2) / F.sum("within")
        ).alias("f_score"),
    )
    feature_names_df = create_small_dataframe(
        examples.sparkSession, enumerate(features.names), "position int, feature string"
    )
    raw_p_value = F.when(
        F.col("f_score").isNotNull(),
        _f_test_p_value(F.col("f_score"), F.col("freedom")),
    )
    rank = rank_small_table(F.desc_nulls_last("f_score"), "feature")
    return (
        feature_names_df.join(
            scores_df.withColumn("tail", raw_p_value), "position", "left"
        )
        .withColumn(
            "p_value",
            F.when(F.col("tail") < _NEGLIGIBLE_P_VALUE, 0.0).otherwise(F.col("tail")),
        )
        .select(
            "feature",
            "f_score",
            "p_value",
            rank.alias("feature_rank"),
            (rank <= keep).alias("selected"),
        )
    )


def rank_by_importance(training_set: TrainingSet, seed: int) -> DataFrame:
    """Rank features by the mean of shallow-forest impurity importance and normalised absolute logistic coefficient."""
    models = fit_all(
        {"forest": SHALLOW_FOREST, "logistic": Logistic()}, training_set, seed
    )
    forest_importances = models["forest"].members[0].featureImportances.toArray()
    abs_coefficients = abs(models["logistic"].members[0].coefficients.toArray())
    importances_df = create_small_dataframe(
        training_set.rows.sparkSession,
        zip(
            training_set.features.names,
            forest_importances,
            abs_coefficients / (abs_coefficients.sum() or 1),
        ),
        "feature string, forest_importance double, logistic_importance double",
    )
    mean_importance = (F.col("forest_importance") + F.col("logistic_importance")) / 2
    averaged_df = importances_df.withColumn("mean_importance", mean_importance)
    return averaged_df.withColumn(
        "feature_rank", rank_small_table(F.desc("mean_importance"), "feature")
    )
