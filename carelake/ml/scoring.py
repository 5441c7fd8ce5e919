"""Batch scoring with a saved model. Each prediction is stored with its inputs and explanation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.ml.explanations import (
    zip_feature_contributions,
    explain_linear,
    explain_shapley,
)
from carelake.ml.features import FeatureSet
from carelake.ml.model import RiskModel, predicted_class
from carelake.ml.risk_factors import Band, summary_fields, top_factors
from carelake.operators.reshape import union_by_name
from carelake.runtime import materialize


def risk_level(probability: Column) -> Column:
    """Bucket a probability into three patient-facing risk levels."""
    return (
        F.when(probability < 0.2, "Low")
        .when(probability < 0.5, "Moderate")
        .when(probability >= 0.5, "High")
    )


def action_level(probability: Column) -> Column:
    """Bucket a probability into four follow-up levels. The top two correspond to a positive prediction."""
    negative_levels = F.when(probability <= 0.3, "Very Low").when(
        probability <= 0.5, "Low"
    )
    return negative_levels.when(probability < 0.7, "Moderate").when(
        probability >= 0.7, "High"
    )


def _score_and_explain(model: RiskModel, examples: DataFrame, seed: int) -> DataFrame:
    """Add `probability` and `contributions` (exact for a logistic model, otherwise estimated Shapley values)."""
    if model.is_linear:
        return model.score(explain_linear(model, examples))
    return explain_shapley(model, examples, seed)


def build_prediction_records(
    model: RiskModel, df: DataFrame, seed: int, bands: Sequence[Band] = ()
) -> DataFrame:
    """Build one nested record per row. `result` and `top_factors` are null if a predictor is missing or non-finite."""
    features = model.features
    inputs = F.struct(*features.predictors).alias("inputs")
    valid_df = features.usable(df, inputs)
    invalid_df = df.where(~features.is_usable()).select(
        F.col(features.id_column).alias("id"), inputs
    )

    probability = F.col("probability")
    result = F.struct(
        probability,
        predicted_class(probability).alias("prediction"),
        risk_level(probability).alias("risk_level"),
        action_level(probability).alias("action_level"),
    )
    factors = top_factors(zip_feature_contributions(features.names), bands=bands)
    explained_df = _score_and_explain(model, valid_df, seed)
    scored_df = explained_df.select(
        "id", "inputs", result.alias("result"), factors.alias("top_factors")
    )
    model_metadata = F.struct(
        F.lit(model.name).alias("name"),
        F.lit(model.scaling.count).alias("training_rows"),
    )
    return union_by_name([scored_df, invalid_df]).withColumn("model", model_metadata)


def score_table(
    df: DataFrame,
    model_dir: str,
    records_dir: str,
    seed: int,
    bands: Sequence[Band] = (),
) -> None:
    """Score `df` with a saved model, without refitting, and append the records to `records_dir` as JSON Lines."""
    model = RiskModel.load(df.sparkSession, model_dir)
    build_prediction_records(model, df, seed, bands).write.json(
        records_dir, mode="append"
    )


def read_records(
    spark: SparkSession, records_dir: str, features: FeatureSet
) -> DataFrame:
    """Read all prediction records written by `score_table`."""
    input_fields = [
        f"`{name}` {'double' if name in features.numbers else 'string'}"
        for name in features.predictors
    ]
    schema = f"""
        id bigint,
        inputs struct<{", ".join(input_fields)}>,
        result struct<probability double, prediction int, risk_level string, action_level string>,
        top_factors array<struct<
            feature string, factor_rank int, contribution double, direction string, relative_size double,
            value_text string, band string, advice string>>,
        model struct<name string, training_rows bigint>
    """
    return spark.read.json(records_dir, schema=schema, mode="FAILFAST")


def summarize_risk(
    model: RiskModel,
    examples: DataFrame,
    bands: Sequence[Band],
    summaries_dir: str,
    seed: int,
) -> DataFrame:
    """Append each example's concerns, protective factors and actions to `summaries_dir` as JSON Lines.

    Returns the top five factors used in each summary, one row per example and factor.
    """
    factors = top_factors(zip_feature_contributions(model.features.names), bands=bands)
    factors_df = materialize(
        _score_and_explain(model, examples, seed).select(
            "id", "probability", factors.alias("factors")
        )
    )
    summaries_df = factors_df.select(
        F.col("id").alias(model.features.id_column),
        risk_level(F.col("probability")).alias("risk_level"),
        *summary_fields("factors", list(model.features.categories)),
    )
    summaries_df.write.json(summaries_dir, mode="append")
    return factors_df.select("id", F.inline("factors"))
