"""Helpers for unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import named
from carelake.functions.numbers import is_finite


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    value_type: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` to long format: `id_columns`, the source column's name in `name_column`, and its `value`."""
    structs = [
        F.struct(
            F.lit(column).alias(name_column),
            named(column).cast(value_type).alias("value"),
        )
        for column in columns
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns with `unpivot_columns`, dropping nulls, NaN and infinities."""
    return unpivot_columns(df, columns, name_column, "double", id_columns).where(
        is_finite("value")
    )
