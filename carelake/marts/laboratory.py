"""Laboratory order marts. The source has one row for each order version received by the warehouse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import EMPTY_KEYS, null_if_in
from carelake.functions.dates import parse_date_prefix
from carelake.functions.numbers import truncate_to_int
from carelake.marts.history import history_mart
from carelake.marts.loading import BEGINNING, Mart

VIRAL_LOAD_TEST_CODE = "ILT0048"
REQUIRED_COLUMNS = ("task_id", "patient_id", "last_updated")


def _order_key() -> Column:
    return null_if_in("task_id", EMPTY_KEYS)


def _test_type() -> Column:
    """Return `test_type` without the stray closing parenthesis that some source systems add."""
    return F.replace("test_type", F.lit(")")).alias("test_type")


def lab_statistics(
    test_code: str = VIRAL_LOAD_TEST_CODE, start: datetime = BEGINNING
) -> Mart:
    """Define a mart with the latest version of each order for one test, including turnaround times."""

    def transform(orders: DataFrame) -> DataFrame:
        return orders.where(F.col("test_code") == test_code).select(
            _order_key().alias("encounter_id"),
            F.col("patient_id").alias("person_id"),
            "dedupe_id",
            F.col("task_authored_on").alias("event_date"),
            F.col("task_authored_on").alias("shr_date"),
            F.col("task_execution_start_date").alias("registration_date"),
            "lab_request_number",
            F.col("birth_date").alias("birthdate"),
            "gender",
            "date_sample_taken",
            F.col("task_status").alias("lab_order_status"),
            "status_reason",
            "note",
            "sample_code",
            "sample_type",
            _test_type(),
            "test_code",
            F.col("encounter_facility").alias("facility_name"),
            F.col("encounter_facility_id").alias("facility_id_code"),
            "lab",
            "lab_id",
            F.col("result").alias("test_results"),
            "date_site_activated",
            "time_facility_to_shr",
            truncate_to_int("shr_lab_turn_around_time").alias(
                "shr_lab_turn_around_time"
            ),
            F.col("last_updated").alias("dw_date_created"),
            "row_id",
        )

    return Mart(transform, "encounter_id", "dw_date_created", start, REQUIRED_COLUMNS)


def facility_orders(facility_id: str, start: datetime = BEGINNING) -> Mart:
    """Define a mart with the latest version of each order for one facility, with date fields parsed as dates."""

    def transform(orders: DataFrame) -> DataFrame:
        return orders.where(F.col("encounter_facility_id") == facility_id).select(
            _order_key().alias("encounter_id"),
            parse_date_prefix("task_authored_on").alias("event_date"),
            "dedupe_id",
            "lab_request_number",
            F.col("birth_date").alias("birthdate"),
            "gender",
            parse_date_prefix("task_authored_on").alias("shr_date"),
            F.col("task_execution_start_date").cast("date").alias("registration_date"),
            parse_date_prefix("date_sample_taken").alias("date_sample_taken"),
            F.col("task_status").alias("lab_order_status"),
            "status_reason",
            "note",
            "sample_code",
            "sample_type",
            _test_type(),
            F.col("encounter_facility_id").alias("facility_id_code"),
            "lab",
            F.col("result").alias("test_results"),
            F.col("last_updated").alias("dw_date_created"),
            F.col("patient_id").alias("person_id"),
            "row_id",
        )

    return Mart(transform, "encounter_id", "dw_date_created", start, REQUIRED_COLUMNS)


def current_orders() -> Mart:
    """Define a mart with the latest version of each order for any test, facility or date. Rejects undated versions."""

    def transform(orders: DataFrame) -> DataFrame:
        return orders.select(
            F.when(F.col("last_updated").isNotNull(), _order_key()).alias(
                "encounter_id"
            ),
            "row_id",
            F.col("patient_id").alias("person_id"),
            F.col("encounter_facility_id").alias("facility_id_code"),
            F.col("task_authored_on").alias("event_date"),
            "lab_request_number",
            F.col("task_status").alias("lab_order_status"),
            _test_type(),
            "lab",
            "note",
            F.col("result").alias("test_results"),
            F.col("last_updated").alias("dw_date_created"),
        )

    return Mart(transform, "encounter_id", "dw_date_created", None, REQUIRED_COLUMNS)


def order_history(start: datetime = BEGINNING) -> Mart:
    """Define a mart with every distinct version of each order, including those without a valid `task_id`."""

    def transform(orders: DataFrame) -> DataFrame:
        return orders.select(
            "lab_request_number",
            "patient_id",
            "task_id",
            "encounter_id",
            F.col("last_updated").alias("dw_date_created"),
            "task_status",
            "status_reason",
            "task_execution_start_date",
            "sample_code",
            "test_type",
            "test_code",
            "task_authored_on",
            "sample_type",
            "date_sample_taken",
            "result",
            "dedupe_id",
            "gender",
            "birth_date",
            "lab_id",
            "encounter_facility",
            "encounter_facility_id",
            "row_id",
        )

    return history_mart(transform, "dw_date_created", start)
