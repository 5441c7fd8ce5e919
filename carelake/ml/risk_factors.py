"""Format feature contributions as risk factors for clinicians. All transformations are row-level."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import case_when
from carelake.functions.columns import once
from carelake.functions.lists import array_sort_by
from carelake.operators.validation import collect_at_most, require_columns

INCREASES, DECREASES = "Increases", "Decreases"

_NEGLIGIBLE_CONTRIBUTION = 0.001
_MAX_BANDS = 1000


@dataclass(frozen=True)
class Band:
    """A range of feature values from `lower` up to the next band's lower bound, with optional clinical advice."""

    feature: str
    lower: float
    band: str
    advice: str | None = None
    lower_included: bool = True


def bands_from_table(rules_df: DataFrame) -> list[Band]:
    """Collect bands from a rule table whose columns match `Band`'s fields. A null `lower` means no lower bound."""
    rules_df = require_columns(rules_df, ["feature", "lower", "band"])
    bands_df = rules_df.withColumn(
        "lower", F.coalesce(F.col("lower").cast("double"), F.lit(-math.inf))
    )
    return [
        Band(**row.asDict()) for row in collect_at_most(bands_df, _MAX_BANDS, "bands")
    ]


def select_top_factors(factors: Column, count: int) -> Column:
    """Return the `count` factors with the largest absolute contribution, breaking ties by feature name."""
    sorted_factors = array_sort_by(
        factors, lambda factor: [-F.abs(factor["contribution"]), factor["feature"]]
    )
    return F.slice(sorted_factors, 1, count)


def display_name(feature: Column, categories: Sequence[str] = ()) -> Column:
    """Format a feature name for display: 'heart_disease' as 'Heart Disease', 'gender_Male' as 'Gender: Male'."""
    for category in categories:
        feature = F.regexp_replace(feature, f"^({category})_", "$1: ")
    return F.initcap(F.translate(feature, "_", " "))


def _format_value(value: Column) -> Column:
    return (
        F.when(value == 1, "Yes")
        .when(value == 0, "No")
        .otherwise(F.format_string("%.2f", value))
    )


def _lookup_band_field(factor: Column, bands: Sequence[Band], field: str) -> Column:
    def matches_band(band: Band) -> Column:
        value = factor["feature_value"]
        meets_lower_bound = (
            value >= band.lower if band.lower_included else value > band.lower
        )
        return (factor["feature"] == band.feature) & meets_lower_bound

    bands_desc = sorted(bands, key=lambda band: (-band.lower, band.lower_included))
    rules = [(matches_band(band), getattr(band, field)) for band in bands_desc]
    return (case_when(rules) if rules else F.lit(None)).cast("string")


def top_factors(factors: Column, count: int = 5, bands: Sequence[Band] = ()) -> Column:
    """Return the top `count` non-negligible factors with their rank, direction, relative size, value and band."""

    def annotate_factors(ranked_factors: Column) -> Column:
        def annotate_factor(factor: Column, index: Column) -> Column:
            contribution = factor["contribution"]
            return F.struct(
                factor["feature"].alias("feature"),
                (index + 1).alias("factor_rank"),
                contribution.alias("contribution"),
                F.when(contribution > 0, INCREASES)
                .otherwise(DECREASES)
                .alias("direction"),
                (100 * F.abs(contribution / ranked_factors[0]["contribution"])).alias(
                    "relative_size"
                ),
                _format_value(factor["feature_value"]).alias("value_text"),
                _lookup_band_field(factor, bands, "band").alias("band"),
                _lookup_band_field(factor, bands, "advice").alias("advice"),
            )

        return F.transform(ranked_factors, annotate_factor)

    filtered_factors = F.filter(
        factors, lambda factor: F.abs(factor["contribution"]) > _NEGLIGIBLE_CONTRIBUTION
    )
    return once(select_top_factors(filtered_factors, count), annotate_factors)


def summary_fields(factors_column: str, categories: Sequence[str] = ()) -> list[Column]:
    """Build the `concerns`, `protective_factors` and `actions` arrays from a `top_factors` column."""

    def select_factors(predicate, *fields: str) -> Column:
        def build_entry(factor: Column) -> Column:
            heading = display_name(factor["feature"], categories).alias("factor")
            return F.struct(heading, *(factor[field].alias(field) for field in fields))

        return F.transform(F.filter(factors_column, predicate), build_entry)

    return [
        select_factors(
            lambda factor: factor["direction"] == INCREASES, "value_text", "band"
        ).alias("concerns"),
        select_factors(
            lambda factor: factor["direction"] == DECREASES, "value_text", "band"
        ).alias("protective_factors"),
        select_factors(lambda factor: F.trim(factor["advice"]) != "", "advice").alias(
            "actions"
        ),
    ]
