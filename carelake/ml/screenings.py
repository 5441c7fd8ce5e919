"""Domain definitions for diabetes screening: features, screening rules and clinical bands."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.ml.features import FeatureSet
from carelake.ml.risk_factors import Band
from carelake.sources.tables import read_table

DIABETES_FEATURES = FeatureSet(
    id_column="screening_id",
    label="diabetes",
    numbers=(
        "age",
        "hypertension",
        "heart_disease",
        "bmi",
        "hba1c_level",
        "blood_glucose_level",
    ),
    categories={
        "smoking_history": (
            "No Info",
            "current",
            "ever",
            "former",
            "never",
            "not current",
        ),
        "gender": ("Female", "Male", "Other"),
    },
)
MEASURES = ("age", "bmi", "hba1c_level", "blood_glucose_level")
UNKNOWN_SMOKING = "No Info"

# Standard clinical thresholds. The advice is a starting point for a screening programme's own rule table.
CLINICAL_BANDS = (
    Band("age", -math.inf, "normal"),
    Band(
        "age", 45, "raised", "Screen at least every three years", lower_included=False
    ),
    Band("bmi", -math.inf, "underweight", "Assess nutrition"),
    Band("bmi", 18.5, "normal"),
    Band("bmi", 25, "overweight", "Advise on diet and activity"),
    Band("bmi", 30, "obese", "Refer for weight management"),
    Band("hba1c_level", -math.inf, "normal"),
    Band("hba1c_level", 5.7, "prediabetes", "Repeat HbA1c within a year"),
    Band("hba1c_level", 6.5, "diabetes", "Confirm with a second HbA1c test"),
    Band("blood_glucose_level", -math.inf, "normal"),
    Band("blood_glucose_level", 100, "prediabetes", "Repeat as a fasting test"),
    Band("blood_glucose_level", 126, "diabetes", "Refer for diagnosis"),
)


def screening_rules() -> dict[str, Column]:
    """Return single-threshold 0/1 classifiers keyed by name, used as baselines for trained models."""
    rules = {
        "age": F.col("age") > 45,
        "bmi": F.col("bmi") >= 30,
        "glucose": F.col("blood_glucose_level") >= 126,
        "hba1c": F.col("hba1c_level") >= 6.5,
    }
    return {name: rule.cast("int") for name, rule in rules.items()}


def read_screenings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the screenings table. Set `spread` to repartition it across all cores if needed (see `read_table`)."""
    return read_table(
        spark,
        data_dir,
        "diabetes_screenings",
        DIABETES_FEATURES.id_column if spread else None,
    )
