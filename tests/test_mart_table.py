import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carelake.marts.table import LoadReport, MartTable
from carelake.sources.filesystem import Folder
from carelake.sources.tables import create_small_dataframe
from tests.support import (
    assert_rows,
    get_file_mtimes,
    get_initial_plan,
    find_shuffled_scans,
)

COLUMNS = "key version value"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key string, version int, value string"
    )


@pytest.fixture
def mart(spark, tmp_path):
    return lambda **options: MartTable(spark, str(tmp_path), ["key"], **options)


def test_upsert_keeps_latest_version_and_reports_all_rows(mart, rows):
    first_report = mart().upsert(
        rows(("a", 1, "x"), ("a", 2, None), ("b", 5, "new"), (None, 1, "?")),
        ["version"],
    )
    second_report = mart().upsert(
        rows(("a", 3, "y"), ("b", 4, "late"), ("b", 3, "later"), ("c", 1, None)),
        ["version"],
    )
    assert first_report == LoadReport(inserted=2, updated=1, set_aside=1)
    assert second_report == LoadReport(inserted=1, updated=1, unchanged=2)
    assert_rows(
        mart().read().dropna(subset="dm_date_created"),
        COLUMNS,
        ("a", 3, "y"),
        ("b", 5, "new"),
        ("c", 1, None),
    )
    assert mart().count() == 3
    last_load_date = mart().latest_time("dm_date_created").date()
    assert (
        not mart().loaded_on(last_load_date).isEmpty()
        and mart().loaded_on(date(2000, 1, 1)).isEmpty()
    )


def test_empty_initial_load_creates_table_with_schema(mart, rows):
    with pytest.raises(FileNotFoundError):
        mart().read()
    assert mart().upsert(rows(), ["version"]) == LoadReport()
    assert mart().read().dtypes == [
        *rows().dtypes,
        ("dm_date_created", "timestamp_ntz"),
    ]
    assert mart().read().count() == 0


def test_replayed_or_empty_load_does_not_modify_files(mart, rows, tmp_path):
    mart().upsert(rows(("a", 1, "x")), ["version"])
    mtimes_before = get_file_mtimes(tmp_path)
    assert mart().upsert(rows(("a", 1, "x")), ["version"]) == LoadReport(unchanged=1)
    assert mart().upsert(rows(), ["version"]) == LoadReport()
    assert mart().overwrite(rows(("a", 1, "x")), ["version"]) == LoadReport(unchanged=1)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_overwrite_applies_any_change_including_older_versions(mart, rows):
    mart().overwrite(rows(("a", 2, "x"), ("b", 1, "x"), ("c", 1, None)), ["version"])
    report = mart().overwrite(
        rows(("a", 1, "x"), ("b", 1, None), ("c", 1, None)), ["version"]
    )
    assert report == LoadReport(updated=2, unchanged=1)
    assert_rows(mart().read(), COLUMNS, ("a", 1, "x"), ("b", 1, None), ("c", 1, None))


def test_failed_load_leaves_mart_readable_and_can_be_retried(
    spark, mart, rows, monkeypatch
):
    mart().upsert(rows(("a", 1, "x")), ["version"])
    failing_df = spark.range(3).select(
        F.lit("a").alias("key"), F.col("id").cast("int").alias("version")
    )
    with pytest.raises(Exception, match="stopped while writing"):
        mart().upsert(
            failing_df.withColumn(
                "value", F.raise_error("stopped while writing").cast("string")
            ),
            ["version"],
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_file", lambda *_: 1 / 0)
        mart().upsert(rows(("a", 2, "y")), ["version"])
    assert_rows(mart().read(), COLUMNS, ("a", 1, "x"))
    assert len(mart().unused_folders()) == 1
    assert mart().upsert(rows(("a", 2, "y")), ["version"]) == LoadReport(updated=1)
    assert_rows(mart().read(), COLUMNS, ("a", 2, "y"))


def test_upsert_rejects_schema_mismatch(mart, rows):
    mart().upsert(rows(("a", 1, "x")), ["version"])
    with pytest.raises(ValueError, match="holds"):
        mart().upsert(rows(("a", 2, "x")).withColumn("value", F.lit(1)), ["version"])


def test_incremental_loads_with_compaction_match_single_load(mart, rows):
    rng = random.Random(5)
    versions = rng.sample(range(1000), 400)
    records = [
        (f"k{rng.randrange(150)}", version, f"v{version}") for version in versions
    ]
    writer, reader = mart(max_segments=2), mart()
    for start, end in [(0, 250), (250, 255), (255, 260), (260, 400)]:
        writer.upsert(rows(*records[start:end]), ["version"])
        expected = {
            key: (key, version, value) for key, version, value in sorted(records[:end])
        }
        assert_rows(reader.read(), COLUMNS, *expected.values())
        assert reader.count() == len(expected)
    assert len({path.rsplit("/", 1)[0] for path in reader.read().inputFiles()}) == 1


def test_small_upsert_prunes_buckets_by_key(spark, mart, rows, tmp_path):
    table = mart(bucket_rows=50, max_segments=2)
    table.upsert(rows(*((f"k{i}", 1, "old") for i in range(400))), ["version"])
    file_contents = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    target_file = (
        table.read().where("key = 'k7'").select(F.input_file_name()).first()[0]
    )
    assert len(file_contents) == 8
    # Corrupt the other bucket files so that reading any of them would fail the load.
    for path in file_contents:
        if not target_file.endswith(str(path)):
            path.write_bytes(b"not Parquet")
    assert table.upsert(rows(("k7", 0, "late")), ["version"]) == LoadReport(unchanged=1)
    assert table.upsert(rows(("k7", 2, "new")), ["version"]) == LoadReport(updated=1)
    for path, content in file_contents.items():
        path.write_bytes(content)
    report = table.upsert(rows(*((f"k{i}", 2, "new") for i in range(500))), ["version"])
    assert report == LoadReport(inserted=100, updated=399, unchanged=1)
    assert_rows(mart().read(), COLUMNS, *((f"k{i}", 2, "new") for i in range(500)))


def test_watermark_is_read_from_manifest_and_time_in_key_prunes_loads(
    spark, mart, tmp_path
):
    early = datetime(2025, 1, 1, 8)
    late = datetime(2025, 1, 1, 8, 0, 5, 500_000)
    table = mart(time_in_key="at")

    def load(*values) -> LoadReport:
        return table.upsert(
            create_small_dataframe(spark, values, "key string, at timestamp_ntz"),
            ["at"],
        )

    assert table.latest_time("at") is None and load(
        ("late", late), ("never", None)
    ) == LoadReport(inserted=2)
    assert load(("early", early), ("never", None)) == LoadReport(
        inserted=1, unchanged=1
    )
    assert load(("late", late)) == LoadReport(unchanged=1) and load() == LoadReport()
    # Corrupt the data files so that scanning them for the watermark would fail.
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"not Parquet")
    assert mart().latest_time("at") == late


def _make_versioned_rows(spark, start: int, stop: int, version: int):
    return spark.range(start, stop).select(
        F.col("id").cast("string").alias("key"), F.lit(version).alias("version")
    )


def test_large_upsert_joins_segments_of_any_size_without_shuffling_them(
    spark, mart, stored_plans
):
    table = mart(bucket_rows=2000)
    table.upsert(_make_versioned_rows(spark, 0, 60_000, 1), ["version"])
    table.upsert(_make_versioned_rows(spark, 0, 100, 5), ["version"])
    table.upsert(_make_versioned_rows(spark, 50, 12_000, 3), ["version"])
    stored_plans.clear()
    report = table.upsert(_make_versioned_rows(spark, 0, 64_000, 3), ["version"])
    assert report == LoadReport(inserted=4000, updated=48_000, unchanged=12_000)
    plans = "\n".join(stored_plans)
    assert (
        plans.count("Bucketed: true") == 3
        and not find_shuffled_scans(plans)
        and "Broadcast" not in plans
    )
    assert_rows(table.read().groupBy("version").count(), "*", (5, 100), (3, 63_900))


def test_read_does_not_shuffle_oldest_segment(spark, mart, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = mart(bucket_rows=10)
    table.upsert(_make_versioned_rows(spark, 0, 160, 1), ["version"])
    table.upsert(_make_versioned_rows(spark, 0, 10, 2), ["version"])
    plan = get_initial_plan(table.read())
    assert "16 out of 16" in plan and "16 out of 16" not in "".join(
        find_shuffled_scans(plan)
    )


def test_load_much_larger_than_mart_uses_more_buckets(spark, mart, stored_plans):
    table = mart(bucket_rows=10)
    table.upsert(_make_versioned_rows(spark, 0, 5, 2), ["version"])
    assert table.upsert(
        _make_versioned_rows(spark, 0, 600, 1), ["version"]
    ) == LoadReport(inserted=595, unchanged=5)
    assert ", 64)" in stored_plans[-1] and ", 8)" not in stored_plans[-1]
    assert_rows(table.read().groupBy("version").count(), "*", (2, 5), (1, 595))
