"""Assign follow-up actions after a screening and count the rows that need each action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import recode
from carelake.ml.model import RiskModel
from carelake.ml.scoring import action_level
from carelake.sources.tables import create_small_dataframe, write_table

FOLLOW_UPS_TABLE = "follow_ups"

# Recommended action for each risk band returned by `action_level`.
ACTIONS = {
    "Very Low": "Continue healthy lifestyle",
    "Low": "Regular health checkups",
    "Moderate": "Schedule follow-up appointment",
    "High": "Schedule immediate consultation",
}


def plan_follow_up(df: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score the usable rows with any saved model and write the unlabelled ones to `FOLLOW_UPS_TABLE` in `output`.

    Returns one row for each of the four actions. `new_rows` counts the unlabelled rows that need the action, while
    `labelled_rows` and known `cases` show how well its risk band matches observed outcomes.
    """
    spark = df.sparkSession
    model = RiskModel.load(spark, model_folder)
    label = F.col("label")
    examples = model.features.usable(df, F.col(model.features.label).alias("label"))
    scored = model.score(examples).withColumn(
        "action_level", action_level(F.col("probability"))
    )

    id_column = F.col("id").alias(model.features.id_column)
    action = recode("action_level", ACTIONS).alias("action")
    follow_ups = scored.where(label.isNull()).select(
        id_column, "probability", "action_level", action
    )
    write_table(follow_ups, output, FOLLOW_UPS_TABLE)

    counts = scored.groupBy("action_level").agg(
        F.count_if(label.isNull()).alias("new_rows"),
        F.count_if(label.isin(0, 1)).alias("labelled_rows"),
        F.count_if(label == 1).alias("cases"),
    )
    actions = create_small_dataframe(
        spark, ACTIONS.items(), "action_level string, action string"
    )
    return actions.join(counts, "action_level", "left").fillna(0)
