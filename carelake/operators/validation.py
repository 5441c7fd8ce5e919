"""Input validation that fails a job before it writes any output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"Required columns are missing: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return `df` if it has all required columns; otherwise raise `MissingColumnsError` listing every missing one."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as a rule table. Raise instead of truncating if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows
