"""History marts, which keep every distinct version of a row instead of only the latest."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from carelake.functions.hashing import row_hash
from carelake.marts.loading import Mart


def history_mart(
    transform: Callable[[DataFrame], DataFrame], cursor_column: str, start: datetime
) -> Mart:
    """Define a mart keyed by `record_hash`, the hash of all transformed columns except `row_id`, in column order.

    A changed version has a new hash and inserts a row. A redelivered version has the same hash and is deduplicated.
    """

    def transform_with_hash(source_df: DataFrame) -> DataFrame:
        transformed_df = transform(source_df)
        hash_fields = [
            field for field in transformed_df.schema if field.name != "row_id"
        ]
        return transformed_df.select(row_hash(hash_fields).alias("record_hash"), "*")

    return Mart(
        transform_with_hash, "record_hash", cursor_column, start, cursor_in_key=True
    )
