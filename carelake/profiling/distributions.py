"""Distributions of numeric columns. Nulls, NaN and infinities are excluded independently for each column.

The DataFrames that are explicitly broadcast here are small, with one row per profiled column.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import lookup_join
from carelake.operators.ordering import add_running_totals
from carelake.operators.quantiles import (
    QUARTILES,
    cumulative_counts,
    exact_quantiles,
    quantile,
    value_counts,
)
from carelake.operators.reshape import unpivot_finite_values
from carelake.sources.tables import create_small_dataframe

_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
_NEGLIGIBLE_DENSITY = 1e-12

# A Gaussian kernel underflows to exactly 0 in double precision at this many bandwidths from its centre.
_KERNEL_CUTOFF = 39


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, minimum, maximum and exact quartiles."""
    value, n = F.col("value"), F.col("n")
    counts_df = value_counts(
        unpivot_finite_values(df, columns, "column_name"), ["column_name"]
    ).withColumn("mass", value * n)
    cumulative_df = add_running_totals(
        counts_df, ["column_name"], ["value"], ["n", "mass"]
    )
    sum_of_squares = F.sum(n * (value - F.col("total_mass") / F.col("total_n")) ** 2)
    summary_df = cumulative_df.groupBy("column_name").agg(
        F.sum(n).alias("n"),
        (F.sum("mass") / F.sum(n)).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
        F.min(value).alias("minimum"),
        *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        F.max(value).alias("maximum"),
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return column_names_df.join(summary_df, "column_name", "left").fillna({"n": 0})


def estimate_quartiles(
    df: DataFrame, measures: Sequence[str], group_column: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles per measure and group from mergeable sketches, with a rank error of at most n / `accuracy`."""
    approx_percentiles = F.percentile_approx(
        "value", list(QUARTILES.values()), accuracy
    )
    quartiles = [
        approx_percentiles[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    values_df = unpivot_finite_values(df, measures, "measure", [group_column])
    return values_df.groupBy("measure", group_column).agg(
        F.count("*").alias("n"), *quartiles
    )


def compute_box_plot_stats(
    df: DataFrame, measures: Sequence[str], group_column: str
) -> DataFrame:
    """Return exact quartiles, whiskers within 1.5 IQR and outlier counts per measure and non-null group."""
    group_keys = ["measure", group_column]
    values_df = unpivot_finite_values(
        df.where(F.col(group_column).isNotNull()), measures, "measure", [group_column]
    )
    cumulative_df = cumulative_counts(value_counts(values_df, group_keys), group_keys)
    quartiles_df = exact_quantiles(cumulative_df, group_keys, QUARTILES)
    fence_offset = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        lookup_join(
            cumulative_df.select(*group_keys, "value", F.col("n").alias("repeats")),
            quartiles_df,
            group_keys,
            "inner",
        )
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("repeats"))).alias("outliers"),
        )
    )


def compute_histograms(
    df: DataFrame, measures: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each measure's values in `bins` equal-width bins, including empty ones. The last bin is right-inclusive."""
    values_df = unpivot_finite_values(df, measures, "measure")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), range_width)),
        F.lit(bins - 1),
    ).cast("int")
    counts_df = (
        values_df.join(F.broadcast(ranges_df), "measure")
        .groupBy("measure", bin_index.alias("bin"))
        .count()
    )
    return (
        ranges_df.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(counts_df, ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            (low + F.col("bin") * range_width / bins).alias("bin_low"),
            (low + (F.col("bin") + 1) * range_width / bins).alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("n"),
        )
    )


def estimate_kernel_density(
    df: DataFrame, measures: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate each non-constant measure's Gaussian kernel density on a uniform grid, with Scott's rule bandwidth.

    Values are pre-aggregated into counts, and each distinct value contributes only to grid points within the cutoff.
    """
    values_df = unpivot_finite_values(df, measures, "measure")
    bandwidth = F.stddev_samp("value") * F.count("*") ** -0.2
    grids_df = values_df.groupBy("measure").agg(
        F.count("*").alias("total"),
        bandwidth.alias("bandwidth"),
        (F.min("value") - 3 * bandwidth).alias("start"),
        ((F.max("value") - F.min("value") + 6 * bandwidth) / (num_points - 1)).alias(
            "step"
        ),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    grids_df = grids_df.where("varies")
    x = F.col("start") + F.col("point") * F.col("step")

    def nearest_grid_index(offset_bandwidths: int) -> Column:
        position = (
            F.col("value") + offset_bandwidths * F.col("bandwidth") - F.col("start")
        ) / F.col("step")
        return F.least(
            F.greatest(F.rint(position), F.lit(0)), F.lit(num_points - 1)
        ).cast("int")

    kernel_sums_df = (
        value_counts(values_df, ["measure"])
        .join(F.broadcast(grids_df), "measure")
        .withColumn(
            "point",
            F.explode(
                F.sequence(
                    nearest_grid_index(-_KERNEL_CUTOFF),
                    nearest_grid_index(_KERNEL_CUTOFF),
                )
            ),
        )
        .groupBy("measure", "point")
        .agg(
            F.sum(
                F.col("n")
                * F.exp(-0.5 * ((x - F.col("value")) / F.col("bandwidth")) ** 2)
            ).alias("mass")
        )
    )
    density = F.col("mass") / (
        F.col("total") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        grids_df.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .join(kernel_sums_df, ["measure", "point"], "left")
        .withColumn(
            "density", F.when(density >= _NEGLIGIBLE_DENSITY, density).otherwise(0.0)
        )
        .select("measure", "point", x.alias("x"), "density")
    )
