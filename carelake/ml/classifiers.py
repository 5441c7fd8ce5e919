"""Jobs that fit and apply a single classifier."""

from dataclasses import replace

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.ml.balancing import balanced_weight, class_sizes
from carelake.ml.features import FeatureSet
from carelake.ml.learners import SHALLOW_FOREST, Learner, NearestNeighboursModel
from carelake.ml.model import RiskModel, predicted_class
from carelake.ml.training import TrainingSet, is_training_row, add_feature_vectors
from carelake.sources.tables import create_small_dataframe


def fit_and_score(
    split_df: DataFrame, features: FeatureSet, learner: Learner, seed: int
) -> DataFrame:
    """Fit on the training rows from `split_examples`, then add `probability` and `prediction` to all rows."""
    model = RiskModel.fit(
        "model",
        learner,
        TrainingSet.of(split_df.where(is_training_row()), features),
        seed,
    )
    return (
        model.score(split_df)
        .withColumn("prediction", predicted_class("probability"))
        .drop("values")
    )


def fit_weighted_forest(
    split_df: DataFrame, features: FeatureSet, seed: int
) -> DataFrame:
    """Run `fit_and_score` with a shallow forest and balanced class weights, adding each row's `class_weight`."""
    weighted_df = split_df.withColumn(
        "class_weight", balanced_weight(split_df.where(is_training_row()))
    )
    return fit_and_score(
        weighted_df,
        features,
        replace(SHALLOW_FOREST, weight_column="class_weight"),
        seed,
    )


def coefficient_table(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return a logistic model's coefficient and odds ratio for each standardised feature and the intercept."""
    coefficients, intercept = model.linear_terms()
    terms = [*zip(model.features.names, coefficients), ("intercept", intercept)]
    terms_df = create_small_dataframe(spark, terms, "term string, coefficient double")
    return terms_df.withColumn("odds_ratio", F.exp("coefficient"))


def classify_knn(
    labelled_df: DataFrame, unlabelled_df: DataFrame, features: FeatureSet, k: int = 5
) -> DataFrame:
    """Return each unlabelled example's `k` nearest labelled neighbours and their majority vote.

    Distances use standardised features. If `labelled_df` is empty, every example gets no neighbours and prediction 0.
    """
    if labelled_df.isEmpty():
        empty_neighbour_ids = F.slice(F.array("id"), 1, 0).alias("neighbour_ids")
        return unlabelled_df.select(
            "id",
            empty_neighbour_ids,
            F.lit(0).alias("positive_votes"),
            F.lit(0).alias("prediction"),
        )
    training_set = TrainingSet.of(labelled_df, features)
    votes_df = NearestNeighboursModel(training_set.rows, k).transform(
        add_feature_vectors(unlabelled_df, training_set.scaling)
    )
    prediction = (2 * F.col("positive_votes") > F.size("neighbours")).cast("int")
    neighbour_ids = F.col("neighbours.id").alias("neighbour_ids")
    return votes_df.select(
        "id", neighbour_ids, "positive_votes", prediction.alias("prediction")
    )


def naive_bayes_log_odds(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Return each unlabelled example's log odds under Gaussian naive Bayes on unscaled features.

    The log odds are computed from log likelihoods, so they stay finite where a probability would underflow. The result
    is empty if either class is missing from `labelled_df`.
    """
    if not all(class_sizes(labelled_df).values()):
        return create_small_dataframe(
            unlabelled_df.sparkSession, [], "id bigint, log_odds double, prediction int"
        )
    feature_vector = array_to_vector(F.col("values"))
    model = NaiveBayes(modelType="gaussian").fit(
        labelled_df.withColumn("features", feature_vector)
    )
    scored_df = model.transform(unlabelled_df.withColumn("features", feature_vector))
    log_likelihoods_df = scored_df.select(
        "id", vector_to_array("rawPrediction").alias("logs")
    )
    log_odds = F.col("logs")[1] - F.col("logs")[0]
    return log_likelihoods_df.select(
        "id", log_odds.alias("log_odds"), (log_odds > 0).cast("int").alias("prediction")
    )
