"""Skew-tolerant deduplication by key.

Rows are reduced map-side first, so even a key that covers a third of the table shuffles only one row per task. Null
keys are treated as equal. Ordering is ascending with nulls first (see `nulls_last`) and should end with a unique
tiebreaker column so that results are deterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName
from carelake.operators.reshape import union_by_name


def _group_packed_rows(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> GroupedData:
    """Group by `keys`, packing `value_cols` into a `_row` struct that is copied as a single block.

    The aggregations are sort-based. Grouping by the key hash first lets the sort compare integers instead of strings.
    """
    packed_df = rows.withColumns(
        {"_hash": F.xxhash64(*keys), "_row": F.struct(*value_cols)}
    )
    return packed_df.groupBy("_hash", *keys)


def _deduplicate_by(
    agg_func: Callable[[str, str], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated_df = _group_packed_rows(
        rows.withColumn("_order", F.struct(*order)), keys, value_cols
    ).agg(
        agg_func("_row", "_order").alias("_kept"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated_df.select(*keys, "_kept.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order`, with all its columns and any `aggregates` over all the key's rows."""
    return _deduplicate_by(F.min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order`, with all its columns and any `aggregates` over all the key's rows."""
    return _deduplicate_by(F.max_by, rows, keys, order, aggregates)


def keep_first_n(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`. Spark also applies limits of up to 1,000 before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    )
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") <= n).drop("_place")
    )


@dataclass(frozen=True)
class CandidateSource:
    """An input to `coalesce_sources`: candidate rows and the sort order used to select one per key."""

    rows: DataFrame
    order: Sequence[ColumnOrName]


def coalesce_sources(
    sources: Sequence[CandidateSource], keys: Sequence[str], required_col: str
) -> DataFrame:
    """For each key, return the top-ranked row from the first source where that row has a non-null `required_col`.

    A source is skipped for a key if its top-ranked row lacks that value. Columns missing from a source are null.
    All sources are processed in a single shuffle.
    """
    order_cols = [f"_order_{index}" for index in range(len(sources))]
    combined_df = union_by_name(
        source.rows.withColumn(name, F.struct(*source.order))
        for name, source in zip(order_cols, sources)
    )
    value_cols = [
        name for name in combined_df.columns if name not in (*keys, *order_cols)
    ]
    top_rows = [F.min_by("_row", order_col) for order_col in order_cols]
    first_valid_row = F.coalesce(
        *(F.when(row[required_col].isNotNull(), row) for row in top_rows)
    )
    coalesced_df = _group_packed_rows(combined_df, keys, value_cols).agg(
        first_valid_row.alias("_kept")
    )
    return coalesced_df.where(F.col("_kept").isNotNull()).select(*keys, "_kept.*")


def keep_unambiguous_keys(
    rows: DataFrame, keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Return one row for each key that maps to exactly one non-null `owner_col` value, dropping all other keys."""
    non_null_df = rows.where(F.col(owner_col).isNotNull())
    deduplicated_df = keep_first(
        non_null_df, keys, [owner_col], _last_holder=F.max(owner_col)
    )
    return deduplicated_df.where(F.col(owner_col) == F.col("_last_holder")).drop(
        "_last_holder"
    )
