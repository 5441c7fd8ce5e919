"""Distributed row numbers and running totals for data too large to sort in one task.

A window function sorts each window partition in a single task. These operators range-partition the rows instead,
number or sum each partition independently, and exchange only the per-partition totals. Range boundaries are sampled,
so the partitions are checkpointed to keep them stable across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName
from carelake.runtime import materialize

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def add_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a zero-based row number across the whole DataFrame, sorted by `order`."""
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn(
            output_col, F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = F.lit(list(offsets)).cast("array<bigint>")[F.col("_slice")]
    return partitioned_df.withColumn(output_col, offset + F.col(output_col)).drop(
        "_slice"
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each value column `x`, add the per-group cumulative sum `running_x` (inclusive) and the total `total_x`.

    `order` must be unique within each group. Large groups are distributed across as many tasks as needed.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", F.struct(*group_cols))

    # Compute a subtotal per group and partition. Only a partition's first and last groups can span other partitions,
    # so `boundary_totals` has at most two rows per partition.
    subtotals = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_totals = subtotals.select(
        "_group",
        "_slice",
        F.count("*").over(group_window).alias("_pieces"),
        F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in value_cols)
        ).alias("_before"),
        F.struct(
            *(F.sum(name).over(group_window).alias(name) for name in value_cols)
        ).alias("_total"),
    ).where(F.col("_pieces") > 1)

    local_window = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals: list[Column] = []
    for name in value_cols:
        offset = F.coalesce(F.col("_before")[name], F.lit(0))
        totals.append(
            (offset + F.sum(name).over(running_window)).alias(f"running_{name}")
        )
        totals.append(
            F.coalesce(F.col("_total")[name], F.sum(name).over(unbounded_window)).alias(
                f"total_{name}"
            )
        )
    return partitioned_df.join(
        F.broadcast(boundary_totals), ["_group", "_slice"], "left"
    ).select(*df.columns, *totals)


def rank_small_table(*order: ColumnOrName) -> Column:
    """Return a one-based rank for small tables (one row per model or feature). Use `add_global_row_number` at scale."""
    return F.row_number().over(Window.orderBy(*order))
