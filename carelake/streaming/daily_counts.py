"""Daily order row counts per facility, updated incrementally from the lab order stream."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from carelake.marts.table import LoadReport, MartTable
from carelake.monitoring.orders import LISTED_COLUMNS, OrderScope
from carelake.sources import schemas
from carelake.streaming.feed import FileFeed


def daily_counts_table(spark: SparkSession, path: str) -> MartTable:
    """Return the daily counts table stored at `path`."""
    return MartTable(spark, path, ["facility_id", "order_day"])


def stream_daily_counts(
    spark: SparkSession, feed: FileFeed, scope: OrderScope, target_path: str
) -> LoadReport:
    """Count distinct order rows per facility and day, and upsert the counts changed by each micro-batch.

    Offline clinics can send data months late and resend unconfirmed rows, so no watermark would be safe.
    The deduplication state therefore keeps a hash of every distinct row on disk.
    """
    orders_df = scope.select(feed.read(spark, schemas.LAB_ORDERS)).where(
        F.col("encounter_facility_id").isNotNull()
    )
    row_hash = F.unhex(F.sha2(F.to_json(F.array(*LISTED_COLUMNS)), 256))
    counts_df = (
        orders_df.select(
            F.col("encounter_facility_id").alias("facility_id"),
            "order_day",
            row_hash.alias("digest"),
        )
        .dropDuplicates(["digest"])
        .groupBy("facility_id", "order_day")
        .agg(F.count("*").alias("order_rows"))
    )
    table = daily_counts_table(spark, target_path)
    # Counts increase monotonically, so the count also serves as the version column.
    return feed.consume(
        counts_df,
        lambda batch_df, _: table.upsert(batch_df, ["order_rows"]),
        output_mode="update",
    )
