"""Sizing, auditing and pagination of the rows pending after a load watermark."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.cleaning import is_valid_key
from carelake.functions.dates import timestamp_ntz_literal
from carelake.operators.ordering import add_global_row_number

PAGE_SIZE = 10_000

# 2^14 HyperLogLog registers give a standard error of 0.8%, using at most 16 KiB per sketch.
_SKETCH_BITS = 14


def filter_after_watermark(orders: DataFrame, watermark: datetime) -> DataFrame:
    """Return the rows updated after `watermark`, which an incremental load would read."""
    return orders.where(F.col("last_updated") > timestamp_ntz_literal(watermark))


def summarize_pending_load(
    orders: DataFrame, watermark: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a single-row summary of the data pending after `watermark`."""
    return filter_after_watermark(orders, watermark).agg(
        F.count("*").alias("total_records"),
        F.count_distinct("encounter_facility_id").alias("total_facilities"),
        F.count_distinct("patient_id").alias("distinct_people"),
        F.count_distinct("encounter_id").alias("distinct_encounters"),
        F.min("last_updated").alias("first_update"),
        F.max("last_updated").alias("last_update"),
        F.ceil(F.count("*") / page_size).alias("total_batches"),
    )


def estimate_monthly_volumes(orders: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct people, encounters and facilities per laboratory and month.

    Only fixed-size sketches are shuffled, so this stays cheap over the whole warehouse.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashes = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashes, _SKETCH_BITS))

    month = F.trunc(F.col("last_updated").cast("date"), "month").alias("update_month")
    return (
        orders.where(F.col("last_updated").isNotNull())
        .groupBy("lab", month)
        .agg(
            F.count("*").alias("total_records"),
            estimate_distinct("patient_id").alias("people"),
            estimate_distinct("encounter_id").alias("encounters"),
            estimate_distinct("encounter_facility_id").alias("facilities"),
        )
    )


def audit_daily_loads(orders: DataFrame, start: datetime) -> DataFrame:
    """Simulate daily loads into an empty mart, returning each day's starting watermark, inserts, updates and failures.

    All days are computed together: a key is inserted on the day it first occurs, and its other rows count as updates.
    """
    pending = filter_after_watermark(orders, start).withColumn(
        "load_day", F.col("last_updated").cast("date")
    )
    has_valid_key = is_valid_key("task_id")
    daily_stats = pending.groupBy("load_day").agg(
        F.count_if(has_valid_key).alias("loaded"),
        F.count_if(~has_valid_key).alias("failed"),
        F.max(F.when(has_valid_key, F.col("last_updated"))).alias("reached"),
    )
    first_seen = (
        pending.where(has_valid_key)
        .groupBy("task_id")
        .agg(F.min("load_day").alias("load_day"))
    )
    daily_inserts = first_seen.groupBy("load_day").agg(F.count("*").alias("inserted"))

    # An unpartitioned window is safe here: only one row per calendar day remains, regardless of order volume.
    day_window = Window.orderBy("load_day")
    previous_watermark = F.max("reached").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_stats.join(daily_inserts, "load_day", "left")
        .fillna({"inserted": 0})
        .select(
            "load_day",
            F.coalesce(previous_watermark, timestamp_ntz_literal(start)).alias(
                "resume_mark"
            ),
            "inserted",
            (F.col("loaded") - F.col("inserted")).alias("updated"),
            "failed",
            F.sum("inserted").over(day_window).alias("mart_rows"),
        )
    )


def paginate(
    df: DataFrame, watermark: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add 1-based `page` and `page_position` to the rows after `watermark`, ordered by (last_updated, row_id)."""
    numbered = add_global_row_number(
        filter_after_watermark(df, watermark), ["last_updated", "row_id"], "_position"
    )
    page = F.call_function("div", F.col("_position"), F.lit(page_size)) + 1
    position = (F.col("_position") % page_size + 1).cast("int")
    return numbered.select(
        *df.columns, page.alias("page"), position.alias("page_position")
    )


def get_page_after(
    df: DataFrame, last_updated: datetime, row_id: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next page by keyset pagination. The cursor includes `row_id` so timestamp ties aren't skipped."""
    cursor_time = timestamp_ntz_literal(last_updated)
    is_after_cursor = (F.col("last_updated") > cursor_time) | (
        (F.col("last_updated") == cursor_time) & (F.col("row_id") > row_id)
    )
    return df.where(is_after_cursor).orderBy("last_updated", "row_id").limit(page_size)
