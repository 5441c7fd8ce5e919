"""Cleaning and normalization of manually entered identifiers, names and codes."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName, as_column

# Placeholder values that exports use for a missing key.
EMPTY_KEYS = ("", "nan")

# Normalized names that are treated as missing: digits only, or a placeholder word.
_INVALID_NAME_PATTERN = r"^(\p{N}+|nan|missing)$"


def null_if_in(value: ColumnOrName, placeholders: Sequence[Any]) -> Column:
    """Replace values that exactly match one of the placeholders with null."""
    value = as_column(value)
    return F.when(~value.isin(*placeholders), value)


def is_valid_key(key: ColumnOrName) -> Column:
    """Check that a key is neither null nor one of `EMPTY_KEYS`. The result is never null."""
    key = as_column(key)
    return key.isNotNull() & ~key.isin(*EMPTY_KEYS)


def _normalize_text(text: ColumnOrName) -> Column:
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}_]+", ""))


def normalize_key(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only letters (including accented ones), digits and underscores; null if empty."""
    return F.nullif(_normalize_text(text), F.lit(""))


def clean_name(text: ColumnOrName) -> Column:
    """Normalize a person's name like `normalize_key`, nulling numeric and placeholder names so they never match."""
    return F.nullif(
        F.regexp_replace(_normalize_text(text), _INVALID_NAME_PATTERN, ""), F.lit("")
    )


def equals_ignoring_case(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case. Whitespace is significant."""
    return F.lower(text).isin(*(value.lower() for value in values))


def case_when(rules: Sequence[tuple[Column, Any]]) -> Column:
    """Return the label of the first matching (condition, label) rule, or null. Supports chaining `.otherwise`."""
    (condition, label), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], keep_others: bool = False
) -> Column:
    """Map values by exact match. Unmapped values become null unless `keep_others` is set."""
    value = as_column(value)
    recoded = case_when([(value == old, new) for old, new in mapping.items()])
    return recoded.otherwise(value) if keep_others else recoded
