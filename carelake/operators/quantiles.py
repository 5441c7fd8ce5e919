"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module counts each distinct
value first, then derives sorted positions from distributed running totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return one row per group and distinct non-null `value`, with its row count in `n`."""
    non_null_df = df.where(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        F.count("*").alias("n")
    )


def cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the cumulative count (`running_n`) and group size (`total_n`) to `value_counts` output."""
    return add_running_totals(counts, group_cols, ["value"], ["n"])


def quantile(fraction: float) -> Column:
    """Aggregate `cumulative_counts` output to the linearly interpolated value at position fraction * (n - 1)."""
    position = fraction * (F.col("total_n") - 1)
    lower_value = F.min(F.when(F.col("running_n") > F.floor(position), F.col("value")))
    upper_value = F.min(F.when(F.col("running_n") > F.ceil(position), F.col("value")))
    return lower_value + (upper_value - lower_value) * F.max(
        position - F.floor(position)
    )


def exact_quantiles(
    cumulative_df: DataFrame, group_cols: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's size `n` and one named quantile column per fraction, given `cumulative_counts` output."""
    quantiles = [quantile(fraction).alias(name) for name, fraction in fractions.items()]
    return cumulative_df.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantiles)
