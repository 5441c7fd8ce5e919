"""Reconcile requests recorded by clinics against orders received by the warehouse.

The join key is the exact request number, regardless of facility. Null or empty request numbers never match.
"""

from datetime import date

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from carelake.operators.joins import lookup_join
from carelake.operators.reshape import union_by_name
from carelake.sources.csv_files import export_csv

MATCH, NO_MATCH = "Match", "No Match"
_REQUEST_NUMBER_COLUMN = "laboratory_request_number"


def clinic_requests(investigations: DataFrame) -> DataFrame:
    """Return investigations that were sent to a laboratory, with the request fields flattened."""
    return investigations.where(F.col("request").isNotNull()).select(
        "person_investigation_id",
        "site_id",
        f"request.{_REQUEST_NUMBER_COLUMN}",
        "request.date_sample_taken",
    )


def match_requests_to_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one `MATCH` row per request and distinct warehouse status, or one `NO_MATCH` row if it is unmatched."""
    statuses = orders.select(
        F.col("long_request_number").alias(_REQUEST_NUMBER_COLUMN), "task_status"
    ).where(F.col(_REQUEST_NUMBER_COLUMN) != "")
    joined_df = lookup_join(
        requests,
        statuses.distinct().withColumn("match_status", F.lit(MATCH)),
        [_REQUEST_NUMBER_COLUMN],
    )
    return joined_df.fillna({"match_status": NO_MATCH}).select(
        "person_investigation_id",
        "task_status",
        "site_id",
        _REQUEST_NUMBER_COLUMN,
        "date_sample_taken",
        "match_status",
    )


def run_reconciliation(
    requests: DataFrame, orders: DataFrame, output_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Export `match_requests_to_orders` output as CSV. Return the written rows and the row count per match status."""
    reconciled_df = match_requests_to_orders(requests, orders)
    observation = Observation()
    status_counts = [
        F.count_if(F.col("match_status") == status).alias(status)
        for status in (MATCH, NO_MATCH)
    ]
    return (
        export_csv(
            reconciled_df.observe(observation, *status_counts),
            output_dir,
            "reconciled_requests",
        ),
        observation.get,
    )


def find_orders_without_request(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return warehouse orders with no matching clinic request, grouped by facility and request number."""
    valid_orders = orders.dropna(
        subset=["encounter_facility_id", "long_request_number"]
    )
    distinct_orders = valid_orders.groupBy(
        F.col("encounter_facility_id").alias("facility_id"),
        F.col("long_request_number").alias(_REQUEST_NUMBER_COLUMN),
    ).agg(F.count("*").alias("versions"), F.max("last_updated").alias("last_updated"))
    request_numbers = (
        requests.select(_REQUEST_NUMBER_COLUMN)
        .where(F.col(_REQUEST_NUMBER_COLUMN) != "")
        .distinct()
    )
    return lookup_join(
        distinct_orders, request_numbers, [_REQUEST_NUMBER_COLUMN], "left_anti"
    ).select(*distinct_orders.columns)


def summarize_gaps(requests: DataFrame, orders: DataFrame, day: date) -> DataFrame:
    """Count clinic requests and warehouse orders per facility: total, unmatched, and sampled on `day`."""
    clinic_df = requests.select(
        F.col("site_id").alias("facility_id"),
        _REQUEST_NUMBER_COLUMN,
        F.col("date_sample_taken").eqNullSafe(day).alias("request_on_day"),
    )
    warehouse_df = orders.where(F.col("long_request_number").isNotNull()).select(
        F.col("encounter_facility_id").alias("facility_id"),
        F.col("long_request_number").alias(_REQUEST_NUMBER_COLUMN),
        F.col("date_sample_taken")
        .startswith(str(day))
        .eqNullSafe(True)
        .alias("order_on_day"),
    )
    # After the union, each source's day flag is null if and only if the row came from the other source.
    combined_df = union_by_name([clinic_df, warehouse_df])
    request_counts = combined_df.groupBy(_REQUEST_NUMBER_COLUMN, "facility_id").agg(
        F.count("request_on_day").alias("requests"),
        F.count_if("request_on_day").alias("requests_on_day"),
        F.bool_or("order_on_day").alias("order_on_day"),
    )
    is_order = F.col("order_on_day").isNotNull()
    # Safe under skew: after aggregation, a window partition has at most one row per facility, like the report itself.
    request_window = Window.partitionBy(_REQUEST_NUMBER_COLUMN)
    on_both_sides = F.bool_or(is_order).over(request_window) & (
        F.sum("requests").over(request_window) > 0
    )
    is_unmatched = ~(
        F.col("on_both_sides") & (F.col(_REQUEST_NUMBER_COLUMN) != "")
    ).eqNullSafe(True)
    return (
        request_counts.withColumn("on_both_sides", on_both_sides)
        .where(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.sum("requests").alias("clinic_requests"),
            F.sum(F.when(is_unmatched, F.col("requests")).otherwise(0)).alias(
                "clinic_unmatched"
            ),
            F.sum("requests_on_day").alias("clinic_on_day"),
            F.count_if(is_order).alias("warehouse_orders"),
            F.count_if(is_order & is_unmatched).alias("warehouse_unmatched"),
            F.count_if("order_on_day").alias("warehouse_on_day"),
        )
    )
