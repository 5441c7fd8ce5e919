"""Numeric helpers that safely handle NaN, infinity and division by zero."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN (which Spark orders above infinity). Null input returns null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def truncate_to_int(value: ColumnOrName) -> Column:
    """Truncate the value towards zero, returning null for NaN or values outside the 32-bit integer range."""
    return finite_or_null(value).try_cast("int")


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide the numerator by the denominator, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability using the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-log_odds))


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, map(as_column, columns))


def gibibytes(size_bytes: ColumnOrName) -> Column:
    """Convert a byte count to GiB, rounded half to even to two decimal places."""
    return F.bround(as_column(size_bytes).cast("double") / 2**30, 2)
