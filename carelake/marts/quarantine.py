"""Pre-load validation: quarantine laboratory orders that cannot be loaded into a keyed mart, with the reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import is_valid_key
from carelake.marts.laboratory import REQUIRED_COLUMNS
from carelake.operators.validation import require_columns
from carelake.sources.tables import write_tables

ACCEPTED, REJECTED = "accepted", "rejected"


def reject_reason() -> Column:
    """Return the first applicable reject reason for an order row, or null if the row is valid."""
    return F.when(~is_valid_key("task_id"), "empty_key").when(
        F.col("last_updated").isNull(), "no_update_time"
    )


def quarantine_orders(orders: DataFrame, output_dir: str) -> dict[str, int]:
    """Write each row to the `ACCEPTED` or `REJECTED` table in `output_dir` and return reject counts by reason."""
    validated_df = require_columns(orders, REQUIRED_COLUMNS).withColumn(
        "reject_reason", reject_reason()
    )
    rejected_df = validated_df.where(F.col("reject_reason").isNotNull())
    tables = write_tables(
        {ACCEPTED: orders.where(reject_reason().isNull()), REJECTED: rejected_df},
        output_dir,
    )
    return dict(tables[REJECTED].groupBy("reject_reason").count().collect())
