"""Laboratory order completion and turnaround time metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import is_valid_key
from carelake.functions.numbers import finite_or_null
from carelake.operators.dedupe import keep_last
from carelake.operators.quantiles import cumulative_counts, quantile
from carelake.sources.registry import add_facility_location


def summarize_turnaround_by_province(
    orders: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return total and completed order counts, with mean and exact median turnaround, per province and laboratory.

    Orders are deduplicated to their latest version. Turnaround statistics cover completed orders only.
    """
    is_completed = F.col("task_status") == "completed"
    order_versions = orders.where(
        is_valid_key("task_id") & F.col("last_updated").isNotNull()
    ).select(
        "task_id",
        "last_updated",
        "row_id",
        "encounter_facility_id",
        "lab",
        is_completed.alias("completed"),
        F.when(is_completed, finite_or_null("shr_lab_turn_around_time")).alias("value"),
    )
    latest_orders = keep_last(order_versions, ["task_id"], ["last_updated", "row_id"])
    enriched_orders = add_facility_location(
        latest_orders, facilities, "encounter_facility_id"
    ).fillna({"province": ""})
    group_cols = ["province", "lab"]
    # Keep orders without a turnaround time as a null value with zero weight, so the input is scanned only once.
    counts = enriched_orders.groupBy(*group_cols, "value").agg(
        F.count("*").alias("orders"),
        F.count_if("completed").alias("completed"),
        F.count("value").alias("n"),
    )
    return (
        cumulative_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("completed").alias("completed"),
            F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias(
                "mean_hours"
            ),
            quantile(0.5).alias("median_hours"),
        )
    )
