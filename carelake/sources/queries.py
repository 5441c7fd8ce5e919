"""Predefined export queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.defaults import GO_LIVE_DATE
from carelake.functions.dates import timestamp_ntz_literal
from carelake.runtime import new_scratch_path
from carelake.sources.csv_files import read_export, write_csv
from carelake.sources.tables import read_table

EXPORTED_ORDER_COLUMNS = (
    "row_id",
    "task_id",
    "lab_request_number",
    "encounter_facility",
    "encounter_facility_id",
    "birth_date",
    "note",
    "shr_lab_turn_around_time",
    "last_updated",
)


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lab orders up to go-live to CSV, append the remaining orders, and read the result back."""
    orders_df = read_table(spark, data_dir, "lab_orders").select(
        *EXPORTED_ORDER_COLUMNS
    )
    export_dir = new_scratch_path(spark, "export")
    in_initial_export = (
        F.col("last_updated") <= timestamp_ntz_literal(GO_LIVE_DATE)
    ).eqNullSafe(True)
    write_csv(orders_df.where(in_initial_export), export_dir, mode="overwrite")
    write_csv(orders_df.where(~in_initial_export), export_dir, mode="append")
    return read_export(spark, export_dir, orders_df.schema)
