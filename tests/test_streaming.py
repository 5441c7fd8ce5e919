import json
import threading
import time
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carelake.marts import laboratory
from carelake.marts.table import LoadReport
from carelake.marts.testing_visits import get_visit_table
from carelake.monitoring.orders import OrderScope
from carelake.sources import schemas
from carelake.sources.tables import ClinicTables
from carelake.streaming.daily_counts import daily_counts_table, stream_daily_counts
from carelake.streaming.feed import FileFeed
from carelake.streaming.marts import stream_mart
from carelake.streaming.testing_changes import stream_testing_changes
from tests.support import make_arrow_table, assert_rows


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return FileFeed(
        str(tmp_path / "landing"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def land(feed, tmp_path):
    """Return a function that atomically adds a Parquet file of source table rows to the feed's landing folder."""

    def write_feed_file(table_name: str, *rows: dict) -> None:
        pq.write_table(make_arrow_table(table_name, *rows), tmp_path / "arriving")
        (tmp_path / "arriving").rename(f"{feed.folder}/{time.time_ns()}.parquet")

    return write_feed_file


def _make_row_version(
    row_id: int, task_id: str | None, day: int | None, result: str | None = None
) -> dict:
    return {
        "row_id": row_id,
        "task_id": task_id,
        "last_updated": day and datetime(2025, 1, day),
        "result": result,
    }


def make_change_event(
    seq: int, hts_number: str, table: str = "hts", site: str = "A", **data
) -> dict:
    payload = json.dumps({"table": table, "data": {"hts_number": hts_number, **data}})
    return {"seq": seq, "site_id": site, "payload": payload}


@contextmanager
def _corrupt_parquet_files(folder: str | Path):
    """Temporarily corrupt the Parquet files in the folder so that any attempt to read them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_late_older_version_is_ignored_across_restarts_and_replays(
    spark, feed, target, land, tmp_path
):
    mart = laboratory.current_orders()
    land(
        "lab_orders",
        _make_row_version(1, "a", 5, "newest"),
        _make_row_version(2, "b", 1, "first"),
        _make_row_version(3, "nan", 1),
    )
    land(
        "lab_orders",
        _make_row_version(4, "a", 2, "late"),
        _make_row_version(5, "c", None),
    )
    assert stream_mart(spark, feed, schemas.LAB_ORDERS, mart, target) == LoadReport(
        2, 0, 1, 2
    )
    land("lab_orders", _make_row_version(6, "b", 1, None))
    assert stream_mart(spark, feed, schemas.LAB_ORDERS, mart, target) == LoadReport(
        updated=1
    )
    replay_report = stream_mart(
        spark,
        FileFeed(feed.folder, str(tmp_path / "forgotten")),
        schemas.LAB_ORDERS,
        mart,
        target,
    )
    assert replay_report == LoadReport(unchanged=4, set_aside=2)
    assert_rows(
        mart.table(spark, target).read(),
        "encounter_id test_results",
        ("a", "newest"),
        ("b", None),
    )


def test_large_batch_is_upserted_without_reading_mart_files(spark, feed, target, land):
    mart = laboratory.current_orders()
    land(
        "lab_orders",
        *(_make_row_version(i, f"t{i}", 2, "first") for i in range(40_000)),
    )
    stream_mart(spark, feed, schemas.LAB_ORDERS, mart, target)
    land(
        "lab_orders",
        *(_make_row_version(i, f"t{i}", 1 + i % 4, "second") for i in range(50_000)),
    )
    with _corrupt_parquet_files(target):
        report = stream_mart(spark, feed, schemas.LAB_ORDERS, mart, target)
    assert report == LoadReport(inserted=10_000, updated=20_000, unchanged=20_000)
    table = mart.table(spark, target)
    assert_rows(
        table.read().groupBy("test_results").count(),
        "*",
        ("first", 20_000),
        ("second", 30_000),
    )
    assert table.count() == 50_000


def test_order_history_deduplicates_versions_keeping_last_row(
    spark, feed, target, land
):
    mart = laboratory.order_history()
    land(
        "lab_orders",
        _make_row_version(1, None, 5, None),
        _make_row_version(2, None, 5, None),
    )
    land(
        "lab_orders",
        _make_row_version(3, None, 5, ""),
        _make_row_version(4, None, 1, "old"),
    )
    stream_mart(spark, feed, schemas.LAB_ORDERS, mart, target)
    assert_rows(mart.table(spark, target).read(), "row_id result", (3, ""), (4, "old"))


def test_polling_stream_runs_until_stopped(spark, feed, target, land):
    mart = laboratory.current_orders()
    polling_feed = FileFeed(feed.folder, feed.checkpoint, poll_seconds=0.2)
    stream_thread = threading.Thread(
        target=stream_mart, args=(spark, polling_feed, schemas.LAB_ORDERS, mart, target)
    )
    stream_thread.start()
    try:
        for count, task_id in enumerate("ab", 1):
            land("lab_orders", _make_row_version(count, task_id, 1))
            deadline = time.monotonic() + 120
            while mart.table(spark, target).count() < count:
                assert stream_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


def test_change_events_replace_snapshot_rows_and_snapshot_loads_once(
    spark, clinic, feed, target, land
):
    def make_snapshot(*hts_numbers: str):
        snapshot_fields = {"test_time": datetime(2025, 1, 1), "purpose": "old"}
        hts_rows = [
            {"hts_id": hts_number, "hts_number": hts_number, **snapshot_fields}
            for hts_number in hts_numbers
        ]
        investigation_rows = [
            {"person_investigation_id": "i", "person_id": "p", "result": "NEGATIVE"}
        ]
        return clinic(
            hts_tests=hts_rows,
            investigations=investigation_rows,
            persons=[{"person_id": "p", "sex": "MALE"}],
        )

    truncated_event = {"seq": 9, "site_id": "A", "payload": '{"table": "hts"'}
    land(
        "change_feed",
        make_change_event(5, "1", laboratory_investigation_id="i"),
        make_change_event(6, "2", "patient"),
        truncated_event,
    )
    assert stream_testing_changes(
        spark, feed, make_snapshot("1", "2"), target
    ) == LoadReport(updated=1, set_aside=1)
    land(
        "change_feed",
        make_change_event(4, "1", purpose="late"),
        make_change_event(7, "3", purpose="new"),
    )
    assert stream_testing_changes(
        spark, feed, make_snapshot("1", "2", "4"), target
    ) == LoadReport(inserted=1, unchanged=1)
    expected = [("1", None, "MALE", 5), ("2", "old", None, None), ("3", "new", None, 7)]
    assert_rows(
        get_visit_table(spark, target).read(),
        "hts_number reason_for_hiv_test sex last_seq",
        *expected,
    )


def test_change_events_are_enriched_from_state_without_scanning_clinic_tables(
    spark, feed, target, land, tmp_path
):
    def append_rows(table_name: str, *rows: dict) -> None:
        (table_dir := tmp_path / "clinic" / f"{table_name}.parquet").mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(
            make_arrow_table(table_name, *rows), table_dir / f"{time.time_ns()}.parquet"
        )

    def make_investigation(
        site: str, investigation_id: str, person_id: str, result: str | None
    ) -> dict:
        return {
            "site_id": site,
            "person_investigation_id": investigation_id,
            "person_id": person_id,
            "result": result,
        }

    def make_change_events(first_seq: int, *investigation_keys: str) -> list[dict]:
        return [
            make_change_event(
                seq, f"n{seq}", site=site, laboratory_investigation_id=investigation_id
            )
            for seq, (site, investigation_id) in enumerate(
                investigation_keys, first_seq
            )
        ]

    append_rows("hts_tests")
    append_rows(
        "investigations",
        make_investigation("A", "1", "p", None),
        make_investigation("B", "2", "p", "NEGATIVE"),
    )
    append_rows("persons", {"site_id": "A", "person_id": "p", "sex": "MALE"})
    clinic_tables = ClinicTables.in_folder(spark, tmp_path / "clinic")
    clinic_streams = ClinicTables.arriving_in(spark, tmp_path / "clinic")
    land("change_feed", *make_change_events(1, "A1", "A1"))
    assert stream_testing_changes(
        spark, feed, clinic_tables, target, clinic_streams
    ) == LoadReport(inserted=2)
    with _corrupt_parquet_files(tmp_path / "clinic"):
        append_rows(
            "investigations",
            make_investigation("A", "1", "p", "POSITIVE"),
            make_investigation("A", "3", "p", "NEGATIVE"),
        )
        land("change_feed", *make_change_events(3, "A1", "B2", "A3", "B1"))
        assert stream_testing_changes(
            spark, feed, clinic_tables, target, clinic_streams
        ) == LoadReport(inserted=4)
    enriched_values = [
        (None, "MALE"),
        (None, "MALE"),
        ("POSITIVE", "MALE"),
        ("NEGATIVE", None),
        ("NEGATIVE", "MALE"),
    ]
    expected = [
        (seq, *values) for seq, values in enumerate([*enriched_values, (None, None)], 1)
    ]
    assert_rows(
        get_visit_table(spark, target).read(), "last_seq hts_test_result sex", *expected
    )


def test_daily_counts_include_late_rows_and_ignore_duplicates(
    spark, feed, target, land
):
    def make_order(
        day: str,
        status: str | None,
        facility_id: str | None = "F",
        lab: str = "CENTRAL",
    ) -> dict:
        scope_fields = {
            "lab": lab,
            "test_type": "HIV Viral Load)",
            "encounter_facility_id": facility_id,
        }
        return {
            **scope_fields,
            "task_authored_on": f"{day}T00:30:00+02:00",
            "task_status": status,
        }

    land(
        "lab_orders",
        make_order("2025-09-16", None),
        make_order("2025-09-16", "a", None),
        make_order("2025-09-16", "a", lab="EAST"),
    )
    stream_daily_counts(spark, feed, OrderScope(), target)
    land(
        "lab_orders",
        make_order("2025-09-16", None),
        make_order("2025-09-16", ""),
        make_order("2020-01-01", "a"),
        make_order("?", "a"),
    )
    stream_daily_counts(spark, feed, OrderScope(), target)
    expected = [("F", date(2025, 9, 16), 2), ("F", date(2020, 1, 1), 1)]
    assert_rows(
        daily_counts_table(spark, target).read(),
        "facility_id order_day order_rows",
        *expected,
    )
