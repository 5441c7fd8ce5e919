"""Selection, sorting and aggregation within array columns, without an explode or a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName, as_column, once

SortKey = Callable[[Column], Sequence[Column]]


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return sort keys that order nulls last. Struct ordering, which these helpers use, puts nulls first by default."""
    value = as_column(value)
    return [value.isNull(), value]


def _with_sort_keys(array: ColumnOrName, key: SortKey) -> Column:
    return F.transform(
        array,
        lambda element, index: F.struct(
            F.struct(*key(element)), index, element.alias("entry")
        ),
    )


def array_min_by(array: ColumnOrName, key: SortKey) -> Column:
    """Return the element with the smallest key (the first on ties), or null if the array is empty."""
    return F.array_min(_with_sort_keys(array, key))["entry"]


def array_max_by(array: ColumnOrName, key: SortKey) -> Column:
    """Return the element with the largest key (the last on ties), or null if the array is empty."""
    return F.array_max(_with_sort_keys(array, key))["entry"]


def array_sort_by(array: ColumnOrName, key: SortKey) -> Column:
    """Sort the array by ascending key, preserving the original order of ties."""
    return F.sort_array(_with_sort_keys(array, key))["entry"]


def array_find_first(
    array: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first element that satisfies the predicate, or null if there is none."""
    return F.get(F.filter(array, predicate), 0)


def exclusive_prefix_sums(numbers: Column, block_size: int = 64) -> Column:
    """Return the sum of all preceding elements for each element of an int array.

    Spark copies an array on every append, so running totals are accumulated per block rather than per element.
    """

    def compute_prefix_sums(array: Column) -> Column:
        def sum_slice(start: Column, length: Column | int) -> Column:
            return F.aggregate(
                F.slice(array, start + 1, length), F.lit(0), lambda acc, x: acc + x
            )

        def append_block_offset(block_offsets: Column, start: Column) -> Column:
            return F.array_append(
                block_offsets,
                F.element_at(block_offsets, -1) + sum_slice(start, block_size),
            )

        def expand_block_offsets(block_offsets: Column) -> Column:
            def prefix_sum_at(_element: Column, index: Column) -> Column:
                return block_offsets[(index / block_size).cast("int")] + sum_slice(
                    index - index % block_size, index % block_size
                )

            return F.transform(array, prefix_sum_at)

        block_starts = F.sequence(F.lit(0), F.size(array), F.lit(block_size))
        return once(
            F.aggregate(
                block_starts, F.array(F.lit(0)).cast("array<int>"), append_block_offset
            ),
            expand_block_offsets,
        )

    return once(numbers, compute_prefix_sums)
