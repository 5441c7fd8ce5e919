"""Reports on laboratory order activity by facility.

Every report starts from a facility roster, because facilities with no orders are the most important ones to surface.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import parse_date_prefix
from carelake.sources.registry import deduplicate_registry
from carelake.sources.tables import create_small_dataframe, write_table

LISTED_COLUMNS = (
    "lab_request_number",
    "task_authored_on",
    "encounter_facility",
    "encounter_facility_id",
    "task_status",
    "date_sample_taken",
)
DEFAULT_LOOKBACK = timedelta(days=7)

# Placeholder for a null status, since map keys cannot be null.
NO_STATUS = "(no status)"


@dataclass(frozen=True)
class OrderScope:
    """Case-sensitive filter for monitored orders: those sent to `lab` whose test type contains `test_type`."""

    lab: str = "CENTRAL"
    test_type: str = "Viral Load"

    def select(self, orders: DataFrame) -> DataFrame:
        """Filter to in-scope orders and add `order_day`, the local date they were authored. Drop undated rows."""
        scoped_orders = orders.where(
            (F.col("lab") == self.lab) & F.col("test_type").contains(self.test_type)
        )
        return scoped_orders.withColumn(
            "order_day", parse_date_prefix("task_authored_on")
        ).where(F.col("order_day").isNotNull())

    def between(self, orders: DataFrame, start: date | None, end: date) -> DataFrame:
        """Apply `select` to orders from `start` to `end`, inclusive. `start` defaults to a week before `end`."""
        start = start or end - DEFAULT_LOOKBACK
        # ISO dates sort lexicographically, and filtering on the raw string lets predicate pushdown skip row groups.
        authored_on = F.col("task_authored_on")
        return self.select(
            orders.where(
                (authored_on >= str(start))
                & (authored_on < str(end + timedelta(days=1)))
            )
        )


def build_facility_roster(facilities: DataFrame) -> DataFrame:
    """Return every registered `facility_id` with its `facility_name`, falling back to the ID if the name is null."""
    facility_name = F.coalesce("facility", "facility_id")
    return deduplicate_registry(facilities).select(
        "facility_id", facility_name.alias("facility_name")
    )


def summarize_request_activity(
    orders: DataFrame, roster: DataFrame, scope: OrderScope, day: date, since: date
) -> DataFrame:
    """Return each roster facility's distinct request counts on `day` and from `since`, and its latest request time."""
    if day is None:
        raise ValueError("A day is required")
    requests = (
        scope.select(orders)
        .groupBy(
            F.col("encounter_facility_id").alias("facility_id"), "lab_request_number"
        )
        .agg(
            F.bool_or(F.col("order_day") == day).alias("on_day"),
            F.bool_or(F.col("order_day") >= since).alias("since_start"),
            F.max("task_authored_on").alias("last_request"),
        )
    )
    has_request_number = F.col("lab_request_number").isNotNull()
    activity = requests.groupBy("facility_id").agg(
        F.count_if(has_request_number & F.col("on_day")).alias("orders_today"),
        F.count_if(has_request_number & F.col("since_start")).alias("total_orders"),
        F.max("last_request").alias("last_request"),
    )
    return roster.join(activity, "facility_id", "left").fillna(
        {"orders_today": 0, "total_orders": 0}
    )


def count_requests_by_status(
    orders: DataFrame,
    roster: DataFrame,
    scope: OrderScope,
    end: date,
    start: date | None = None,
) -> DataFrame:
    """Count distinct requests per roster facility and status. A facility without orders gets one `no_orders` row."""
    counts = (
        scope.between(orders, start, end)
        .groupBy(F.col("encounter_facility_id").alias("facility_id"), "task_status")
        .agg(F.count_distinct("lab_request_number").alias("order_count"))
    )
    roster_counts = roster.select("facility_id").join(counts, "facility_id", "left")
    return roster_counts.withColumn("no_orders", F.col("order_count").isNull()).fillna(
        {"order_count": 0}
    )


def build_status_maps(counts: DataFrame) -> DataFrame:
    """Aggregate `count_requests_by_status` output into one row per facility, with a status-to-count `statuses` map."""
    status_counts = counts.groupBy(
        "facility_id",
        "no_orders",
        F.coalesce("task_status", F.lit(NO_STATUS)).alias("status"),
    ).agg(F.sum("order_count").alias("order_count"))
    entries = F.collect_list(
        F.when(~F.col("no_orders"), F.struct("status", "order_count"))
    )
    return status_counts.groupBy("facility_id", "no_orders").agg(
        F.map_from_entries(F.sort_array(entries)).alias("statuses")
    )


def publish_status_counts(counts: DataFrame, output_dir: str) -> DataFrame:
    """Write the status counts to `output_dir` as a table and as JSON for a dashboard. Return the written table."""
    written_df = write_table(counts, output_dir, "facility_statuses")
    build_status_maps(written_df).write.json(
        f"{output_dir}/facility_statuses.json", mode="overwrite"
    )
    return written_df


def list_orders(
    orders: DataFrame,
    roster: DataFrame,
    scope: OrderScope,
    end: date,
    start: date | None = None,
) -> DataFrame:
    """Return the distinct order rows for roster facilities. A request appears once for each status it has had."""
    distinct_orders = (
        scope.between(orders, start, end).select(*LISTED_COLUMNS).distinct()
    )
    return distinct_orders.join(
        roster,
        distinct_orders["encounter_facility_id"] == roster["facility_id"],
        "left_semi",
    )


def daily_check(
    orders: DataFrame, roster: DataFrame, scope: OrderScope, day: date
) -> DataFrame:
    """Count each roster facility's distinct order rows on `day` and flag whether it sent any."""
    distinct_orders = scope.between(orders, day, day).select(*LISTED_COLUMNS).distinct()
    counts = distinct_orders.groupBy(
        F.col("encounter_facility_id").alias("facility_id")
    ).agg(F.count("*").alias("order_rows"))
    roster_counts = roster.join(counts, "facility_id", "left").fillna({"order_rows": 0})
    has_orders = (F.col("order_rows") > 0).alias("has_orders")
    return roster_counts.select(
        "facility_id", F.lit(day).alias("report_day"), "order_rows", has_orders
    )


def format_daily_check(check_df: DataFrame, day: date) -> DataFrame:
    """Format `daily_check` output as sorted report lines: facilities with orders first, then those without."""
    headings = [
        (True, f"Facilities with orders on {day}:"),
        (False, f"Facilities without orders on {day}:"),
    ]
    count_suffix = F.when(F.col("has_orders"), F.format_string("(%d)", "order_rows"))
    entry = F.concat(F.lit("  "), F.concat_ws(" ", "facility_id", count_suffix))
    entries = check_df.select("has_orders", "facility_id", entry.alias("line"))
    lines = entries.unionByName(
        create_small_dataframe(
            check_df.sparkSession, headings, "has_orders boolean, line string"
        ),
        True,
    )
    return lines.orderBy(F.desc("has_orders"), F.asc_nulls_first("facility_id")).select(
        "line"
    )


def run_daily_check(
    orders: DataFrame, roster: DataFrame, scope: OrderScope, day: date, output_dir: str
) -> DataFrame:
    """Write the daily check to `output_dir` as a table and as a text report. Return the written table."""
    table_name = f"orders_{day}"
    written_df = write_table(
        daily_check(orders, roster, scope, day), output_dir, table_name
    )
    format_daily_check(written_df, day).write.mode("overwrite").text(
        f"{output_dir}/{table_name}.txt"
    )
    return written_df
