"""Helpers for referencing columns and reusing expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark inlines an expression everywhere it is referenced, including inside array lambdas and pushed-down
    filters. Binding it to a lambda variable avoids recomputing expensive expressions.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as struct field access."""
    return f"`{name.replace('`', '``')}`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quoted(name))
