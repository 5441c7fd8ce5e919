"""Profiling of string and categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from carelake.operators.quantiles import value_counts
from carelake.operators.reshape import unpivot_columns
from carelake.runtime import materialize

# A column is imbalanced if the ratio of its largest class to its smallest exceeds this threshold.
IMBALANCE_LIMIT = 1.5
MARGIN_LABEL = "All"


def profile_missing(df: DataFrame) -> DataFrame:
    """Return each column's type and null, blank (or NaN) and filled counts, in one pass without shuffling values."""

    def is_blank(field: StructField) -> Column:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return F.isnan(field.name)
        return (
            F.trim(field.name) == ""
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )

    def summarize_field(field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            (F.count("*") - F.count(field.name)).alias("nulls"),
            F.count_if(is_blank(field)).alias("blanks"),
            (F.count(field.name) - F.count_if(is_blank(field))).alias("filled"),
        )

    return df.agg(F.array(*map(summarize_field, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def profile_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, exact distinct count and most frequent value (the lowest on ties)."""
    counts_df = (
        unpivot_columns(df, columns, "column_name", "string")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count null row per column so that every column appears in the result even if the input is empty.
    placeholders_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    is_not_null = F.col("value").isNotNull()
    non_null_count = F.when(is_not_null, F.col("count")).otherwise(0)
    return (
        counts_df.union(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(F.col("count") - non_null_count).alias("nulls"),
            F.sum(non_null_count).alias("non_nulls"),
            F.count("value").alias("distinct_values"),
            F.min(F.when(is_not_null, F.struct(-F.col("count"), "value")))[
                "value"
            ].alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )


def compute_class_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and balanced class weight per column and value, with the column's imbalance ratio."""
    counts_df = value_counts(
        unpivot_columns(df, columns, "column_name", "string"), ["column_name"]
    )
    column_stats_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("total"),
        F.count("*").alias("classes"),
        (F.max("n") / F.min("n")).alias("imbalance_ratio"),
    )
    # Safe to broadcast: `column_stats_df` has one row per profiled column.
    return counts_df.join(F.broadcast(column_stats_df), "column_name").select(
        "column_name",
        F.col("value").alias("class_value"),
        "n",
        (F.col("n") / F.col("total")).alias("share"),
        (F.col("total") / (F.col("classes") * F.col("n").cast("double"))).alias(
            "balanced_weight"
        ),
        "imbalance_ratio",
        (F.col("imbalance_ratio") > IMBALANCE_LIMIT).alias("imbalanced"),
    )


def cross_tabulate(df: DataFrame, outcome: str, category: str) -> DataFrame:
    """Cross-tabulate `outcome` (cast to string) by `category`, with counts and shares of each outcome and of the total.

    Empty combinations are zero-filled, and the outcome `MARGIN_LABEL` holds the marginal totals. `category` may have any
    cardinality, but `outcome` should have low cardinality because every category is paired with every outcome.
    """
    non_null_df = df.where(F.col(outcome).isNotNull() & F.col(category).isNotNull())
    counts_df = non_null_df.groupBy(
        F.col(outcome).cast("string").alias("outcome"), category
    ).agg(F.count("*").alias("n"))
    counts_df = materialize(counts_df)
    margin_df = counts_df.groupBy(category).agg(F.sum("n").alias("n"))
    cells_df = counts_df.unionByName(
        margin_df.withColumn("outcome", F.lit(MARGIN_LABEL))
    )
    outcome_totals_df = (
        cells_df.groupBy("outcome")
        .agg(F.sum("n").alias("outcome_n"))
        .agg(F.collect_list(F.struct("*")))
    )
    grand_total = F.array_max("outcomes.outcome_n").alias("total")
    combinations_df = margin_df.withColumn(
        "outcomes", outcome_totals_df.scalar()
    ).select(category, grand_total, F.inline("outcomes"))
    return (
        combinations_df.join(cells_df, ["outcome", category], "left")
        .fillna({"n": 0})
        .withColumns(
            {
                "row_share": F.col("n") / F.col("outcome_n"),
                "total_share": F.col("n") / F.col("total"),
            }
        )
        .drop("outcome_n", "total")
    )
