import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from carelake.marts import queries, sql
from carelake.marts.change_messages import (
    APPLICABLE,
    MALFORMED,
    OTHER_TABLE,
    decode_changes,
)
from carelake.marts.load_planning import (
    audit_daily_loads,
    get_page_after,
    paginate,
    summarize_pending_load,
)
from carelake.marts.quarantine import quarantine_orders
from carelake.marts.table import LoadReport
from carelake.marts.testing_visits import load_visit_snapshot, get_visit_table
from carelake.sources import schemas
from carelake.sources.tables import read_table, create_small_dataframe
from tests.support import assert_rows, assert_same_table, rows_of, run_sql

START = datetime(2025, 2, 18)
DAY_ONE = datetime(2025, 3, 1, 8)
DAY_TWO = datetime(2025, 3, 2, 8)


def test_every_input_row_is_accepted_or_quarantined(spark, table, tmp_path):
    cases = [(task_id, DAY_ONE) for task_id in ("t", " ", "NaN", "", "nan")] + [
        ("t", None),
        (None, None),
    ]
    rows = [
        {"row_id": i, "task_id": task_id, "last_updated": ts}
        for i, (task_id, ts) in enumerate(cases)
    ]
    assert quarantine_orders(table("lab_orders", *rows), str(tmp_path)) == {
        "empty_key": 3,
        "no_update_time": 1,
    }
    assert_rows(
        read_table(spark, str(tmp_path), "accepted"), "row_id", (0,), (1,), (2,)
    )


def test_visit_snapshot_reflects_changes_in_joined_tables(spark, clinic, tmp_path):
    hts_tests = [
        {
            "hts_id": "h1",
            "hts_number": "",
            "test_time": DAY_ONE,
            "laboratory_investigation_id": "i",
        },
        {
            "hts_id": "h2",
            "hts_number": "2",
            "test_time": DAY_ONE,
            "laboratory_investigation_id": "i",
            "site_id": "B",
        },
        {"hts_id": "h3", "hts_number": "3"},
        {"hts_id": "h4", "test_time": DAY_ONE},
    ]

    def load(result: str) -> LoadReport:
        investigations = [
            {"person_investigation_id": "i", "person_id": "p", "result": result}
        ]
        persons = [{"person_id": "p", "birthdate": date(2000, 3, 2)}]
        return load_visit_snapshot(
            clinic(hts_tests=hts_tests, investigations=investigations, persons=persons),
            str(tmp_path),
        )

    assert load("PENDING") == LoadReport(inserted=2, set_aside=2)
    assert load("NEGATIVE") == LoadReport(updated=1, unchanged=1, set_aside=2)
    snapshot_df = get_visit_table(spark, str(tmp_path)).read()
    assert_rows(
        snapshot_df,
        "hts_number hts_test_result age_at_visit",
        ("", "NEGATIVE", 24),
        ("2", None, None),
    )


def test_change_messages_decode_to_source_rows(spark, rough_dir):
    messages_df = queries.hts_change_messages(spark, rough_dir)
    source_table = pq.read_table(f"{rough_dir}/hts_tests.parquet")
    decoded_df = decode_changes(
        messages_df.drop("hts_id"), "hts", schemas.HTS_CHANGE, "hts_id"
    )
    assert_same_table(
        decoded_df.select(*source_table.schema.names).toArrow(), source_table
    )
    for (payload,) in rows_of(messages_df, "payload"):
        message = json.loads(payload)
        assert message["table"] == "hts" and {*message["data"], "site_id"} == set(
            source_table.schema.names
        )


def test_only_well_formed_messages_for_target_table_are_applicable(spark):
    # Synthetic payloads, most of them deliberately malformed.
    valid = '{"data": {"x": [1], "hts_number": "\\u00e9", "test_time": "soon", "pregnant": "?"}, "table": "hts"}'
    expected_outcomes = {
        valid: APPLICABLE,
        f" {valid}\n": APPLICABLE,
        valid.replace('"hts"', '"HTS"'): OTHER_TABLE,
    }
    malformed = [
        valid[:-1],
        valid + "}",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        "",
        "null",
        None,
    ]
    malformed += [
        '{"table": "hts", "data": {"hts_number": 5}}',
        '{"table": "hts", "data": "x"}',
    ]
    malformed += ['{"data": {"table": "hts", "hts_number": "1"}}']
    malformed += [
        f'{valid}, "end of payload"] junk',
        valid.replace("[1]", "NaN"),
        valid.replace("[1]", '"\\q"'),
    ]
    expected_outcomes[valid.replace('"x": [1]', '"x": 1, "x": {"y": 1, "y": 2}')] = (
        APPLICABLE
    )
    expected_outcomes |= dict.fromkeys(malformed, MALFORMED)
    messages_df = create_small_dataframe(
        spark,
        [(payload, payload) for payload in expected_outcomes],
        "sent string, payload string",
    )
    decoded_df = decode_changes(messages_df, "hts", schemas.HTS_CHANGE, "hts_number")
    assert_rows(decoded_df, "sent outcome", *expected_outcomes.items())
    assert_rows(
        decoded_df.where(F.col("sent") == valid),
        "hts_number test_time pregnant purpose",
        ("é", None, None, None),
    )


def test_pagination_keeps_rows_with_tied_timestamps(table):
    orders_df = table(
        "lab_orders",
        *({"row_id": row_id, "last_updated": DAY_ONE} for row_id in (30, 10, 20)),
        {"row_id": 5},
    )
    assert_rows(
        paginate(orders_df, START, 2),
        "row_id page page_position",
        (10, 1, 1),
        (20, 1, 2),
        (30, 2, 1),
    )
    assert_rows(get_page_after(orders_df, DAY_ONE, 20, 2), "row_id", (30,))


def test_pending_load_summary_has_zero_counts_for_empty_input(table):
    assert_rows(
        summarize_pending_load(table("lab_orders"), START),
        "*",
        (0, 0, 0, 0, None, None, 0),
    )


def test_day_with_only_failures_does_not_advance_watermark(table):
    cases = [("nan", DAY_ONE), ("t", DAY_TWO), ("t", DAY_TWO)]
    orders_df = table(
        "lab_orders",
        *({"task_id": task_id, "last_updated": ts} for task_id, ts in cases),
    )
    audit_df = audit_daily_loads(orders_df, START)
    assert_rows(
        audit_df,
        "*",
        (DAY_ONE.date(), START, 0, 0, 1, 0),
        (DAY_TWO.date(), START, 1, 1, 0, 1),
    )


def test_approx_load_volumes_are_close_to_exact_counts(spark, rough_dir):
    exact_volumes = {
        (row["lab"], row["update_month"]): row
        for row in run_sql(rough_dir, sql.EXACT_LOAD_VOLUMES).to_pylist()
    }
    estimates = queries.approx_load_volumes(spark, rough_dir).collect()
    assert len(estimates) == len(exact_volumes)
    for row in estimates:
        expected = exact_volumes[row["lab"], row["update_month"]]
        assert row["total_records"] == expected["total_records"]
        for column in ("people", "encounters", "facilities"):
            assert row[column] == pytest.approx(expected[column], rel=0.05, abs=3)


def test_all_nine_marts_are_refreshed_from_catalog(spark, rough_dir):
    report = queries.warehouse_mart_refresh(spark, rough_dir).collect()
    assert len(report) == 9 and not spark.catalog.listTables(pattern="warehouse_*")
    assert all(
        row.inserted == len(run_sql(rough_dir, getattr(sql, row.mart.upper())))
        for row in report
    )
