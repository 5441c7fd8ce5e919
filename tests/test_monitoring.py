import json
from datetime import date

import pytest

from carelake.monitoring import orders as reports
from carelake.monitoring.orders import NO_STATUS, OrderScope
from carelake.monitoring.reconciliation import (
    find_orders_without_request,
    run_reconciliation,
    summarize_gaps,
)
from carelake.monitoring.submissions import month_end_flags
from carelake.sources import schemas
from carelake.sources.tables import read_table, create_small_dataframe
from tests.support import assert_rows, data_folder, get_final_plan, read_part_files

DAY = date(2025, 9, 16)


@pytest.fixture
def watched(table):
    """Return the orders, facility roster and scope used as report inputs.

    The data covers a request with two statuses just after local midnight, an older request, and a facility
    with no orders.
    """

    def make_order(request_number: str, authored_on: str, status: str | None) -> dict:
        scope = {
            "lab": "CENTRAL",
            "test_type": "Viral Load",
            "encounter_facility_id": "A",
        }
        return {
            **scope,
            "lab_request_number": request_number,
            "task_authored_on": authored_on,
            "task_status": status,
        }

    todays_orders = [
        make_order("1", "2025-09-16T00:30:00+02:00", status)
        for status in ("requested", "requested", None)
    ]
    orders_df = table(
        "lab_orders",
        *todays_orders,
        make_order("2", "2025-09-08T23:00:00+02:00", "completed"),
        make_order("3", "soon", None),
    )
    facility_rows = [
        {"line_no": 1, "facility_id": " A", "facility": "Busy"},
        {"line_no": 2, "facility_id": "B"},
    ]
    facilities_df = table("facilities", *facility_rows)
    return orders_df, reports.build_facility_roster(facilities_df), OrderScope()


def test_activity_counts_requests_and_includes_facilities_without_orders(watched):
    activity_df = reports.summarize_request_activity(
        *watched, DAY, since=date(2025, 1, 1)
    )
    assert_rows(
        activity_df,
        "*",
        ("A", "Busy", 1, 2, "2025-09-16T00:30:00+02:00"),
        ("B", "B", 0, 0, None),
    )
    with pytest.raises(ValueError, match="day"):
        reports.summarize_request_activity(*watched, None, since=DAY)


def test_activity_pushes_down_filters_and_prunes_columns(spark, watched, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    orders_df = read_table(spark, data_folder("sf0.001"), "lab_orders")
    plan = get_final_plan(
        reports.summarize_request_activity(orders_df, *watched[1:], DAY, DAY)
    )
    assert (
        "EqualTo(lab,CENTRAL)" in plan
        and "note" not in plan
        and plan.count("FileScan") == 1
    )


def test_status_counts_are_also_published_as_one_json_record_per_facility(
    watched, tmp_path
):
    published_df = reports.publish_status_counts(
        reports.count_requests_by_status(*watched, DAY), str(tmp_path)
    )
    assert_rows(
        published_df,
        "*",
        ("A", "requested", 1, False),
        ("A", None, 1, False),
        ("B", None, 0, True),
    )
    records = map(
        json.loads, read_part_files(tmp_path / "facility_statuses.json").splitlines()
    )
    statuses = {record["facility_id"]: record["statuses"] for record in records}
    assert statuses == {"A": {"requested": 1, NO_STATUS: 1}, "B": {}}


def test_daily_check_counts_rows_and_writes_text_report(watched, tmp_path):
    assert_rows(
        reports.run_daily_check(*watched, DAY, str(tmp_path)),
        "*",
        ("A", DAY, 2, True),
        ("B", DAY, 0, False),
    )
    expected_lines = [
        "Facilities with orders on 2025-09-16:",
        "  A (2)",
        "Facilities without orders on 2025-09-16:",
        "  B",
    ]
    assert (
        read_part_files(tmp_path / "orders_2025-09-16.txt").splitlines()
        == expected_lines
    )


def test_reconciliation_counts_both_directions_and_never_matches_blank_keys(
    spark, table, tmp_path
):
    request_numbers = [*map(str, range(77)), "", None]
    order_numbers = [*map(str, range(49, 96)), "", None]
    request_rows = [
        (f"i{n}", "A", number, DAY) for n, number in enumerate(request_numbers)
    ]
    requests_df = create_small_dataframe(
        spark, request_rows, schemas.CLINIC_REQUEST_LIST
    )
    orders_df = table(
        "lab_orders",
        *(
            {"long_request_number": n, "encounter_facility_id": "B"}
            for n in 2 * order_numbers
        ),
    )
    assert run_reconciliation(requests_df, orders_df, str(tmp_path))[1] == {
        "Match": 28,
        "No Match": 51,
    }
    assert find_orders_without_request(requests_df, orders_df).count() == 20
    assert_rows(
        summarize_gaps(requests_df, orders_df, DAY),
        "*",
        ("A", 79, 51, 79, 0, 0, 0),
        ("B", 0, 0, 0, 48, 20, 0),
    )


def test_only_month_end_backups_are_flagged(spark):
    submissions = [
        ("A", "2024-07-24"),
        ("A", "08/25/2025"),
        ("A", "2024-10-30"),
        ("B", "2024-07-03"),
        (None, "2024-07-30"),
    ]
    assert_rows(
        month_end_flags(
            create_small_dataframe(spark, submissions, schemas.SUBMISSION_LOG)
        ),
        "*",
        ("A", 0, 1, 0),
    )
