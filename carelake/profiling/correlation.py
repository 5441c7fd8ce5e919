"""Pairwise correlation and linear regression of numeric columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numbers import finite_or_null
from carelake.sources.tables import create_small_dataframe


def compute_pairwise_trends(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation and least-squares regression of y on x for every ordered pair of columns.

    Each pair uses the rows where both values are finite. The moments of every unordered pair are aggregated in one
    pass, and both directions are derived from them. Statistics that are undefined for a constant column are null.
    """
    pairs = [
        (pair_id, a, b)
        for pair_id, (a, b) in enumerate(combinations_with_replacement(columns, 2))
    ]
    finite_df = df.select(*(finite_or_null(name).alias(name) for name in columns))
    pair_structs = [
        F.struct(F.lit(pair_id).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
        for pair_id, a, b in pairs
    ]

    def variance_or_null(side: str) -> Column:
        return F.when(F.min(side) < F.max(side), F.var_pop(side)).alias(
            f"variance_{side}"
        )

    moments_df = (
        finite_df.select(F.inline(F.array(*pair_structs)))
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.covar_pop("a", "b").alias("covariance"),
            *(F.avg(side).alias(f"mean_{side}") for side in "ab"),
            *map(variance_or_null, "ab"),
        )
    )
    is_self_pair = F.col("name_a") == F.col("name_b")

    def fit_trend(x: str, y: str) -> Column:
        slope = F.when(is_self_pair, F.col("variance_a")).otherwise(
            F.col("covariance")
        ) / F.col(f"variance_{x}")
        stddev_product = F.sqrt("variance_a") * F.sqrt("variance_b")
        correlation = F.when(is_self_pair, slope).otherwise(
            F.col("covariance") / stddev_product
        )
        return F.struct(
            F.col(f"name_{x}").alias("x_column"),
            F.col(f"name_{y}").alias("y_column"),
            F.coalesce("n", F.lit(0)).alias("n"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            (F.col(f"mean_{y}") - slope * F.col(f"mean_{x}")).alias("intercept"),
        )

    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "pair int, name_a string, name_b string"
    )
    trends = F.when(is_self_pair, F.array(fit_trend("a", "b"))).otherwise(
        F.array(fit_trend("a", "b"), fit_trend("b", "a"))
    )
    return pairs_df.join(moments_df, "pair", "left").select(F.inline(trends))
