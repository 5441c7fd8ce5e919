"""Data-dependent encoding and imputation of categorical columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.ordering import add_running_totals
from carelake.operators.reshape import unpivot_columns


def add_ordinal_codes(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Add an ordinal-encoded column for each `{output column: input string column}` entry in `column_mapping`.

    A value's code is its zero-based index among the input column's sorted distinct values.
    """
    categories_df = (
        unpivot_columns(df, list(column_mapping.values()), "column", "string")
        .dropna()
        .distinct()
    )
    ranked_df = add_running_totals(
        categories_df.withColumn("one", F.lit(1)), ["column"], ["value"], ["one"]
    )
    code = (F.col("running_one") - 1).cast("int")
    vocabulary_df = broadcast_if_small(
        ranked_df.select("column", "value", code.alias("code"))
    )
    encoded_df = df
    for output_column, input_column in column_mapping.items():
        lookup_df = (
            vocabulary_df.where(F.col("column") == input_column)
            .select("value", "code")
            .toDF(input_column, output_column)
        )
        encoded_df = lookup_join(encoded_df, lookup_df, [input_column])
    return encoded_df.select(*df.columns, *column_mapping)


def impute_with_mode(df: DataFrame, column: str, placeholder: str) -> Column:
    """Replace `placeholder` with the mode of the column's other values, if any. Ties resolve to the lowest value."""
    value_counts = df.where(F.col(column) != placeholder).groupBy(column).count()
    mode = value_counts.select(
        F.min_by(column, F.struct(-F.col("count"), column))
    ).scalar()
    return F.coalesce(F.when(F.col(column) == placeholder, mode), column)
