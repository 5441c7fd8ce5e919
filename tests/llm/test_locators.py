import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.llm import locators
from carelake.llm.batch_log import BatchLog
from carelake.llm.frames import stored
from carelake.llm.locators import row_locator, read_texts_by_locator
from tests.llm.corpus import LONG_TEXT


@pytest.mark.parametrize("by_tasks", [True, False])
def test_texts_read_by_locator_match_spark_reader(
    spark, tmp_path, monkeypatch, by_tasks
):
    monkeypatch.setattr(locators, "tasks_can_open", lambda *_: by_tasks)
    monkeypatch.setattr(locators, "_SPAN_ROWS", 500)
    source_dir = tmp_path / "a b+c%20é"
    source_dir.mkdir()
    texts = [None, "", LONG_TEXT, *(f"text {i}" for i in range(2000))]
    # The last table deliberately contains invalid UTF-8.
    tables = [
        {"text": texts},
        {"TEXT": pa.array(texts[:9], pa.large_string())},
        {"other": [1, 2]},
    ]
    tables += [
        {"text": pa.array(texts[:9]).dictionary_encode()},
        {"text": pa.array([b"\xff\xfe"]).view(pa.string())},
    ]
    for i, columns in enumerate(tables):
        pq.write_table(
            pa.table(columns), source_dir / f"{i}.parquet", row_group_size=700
        )
    source_df = spark.read.schema("text string").parquet(str(source_dir))
    expected_df = stored(
        source_df.select(row_locator(source_df), "text").where(
            F.col("locator.row") % 233 < 3
        ),
        "wanted",
    )

    def collect_sorted(df):
        return (
            df.select("locator", F.col("text").cast("binary"))
            .orderBy("locator")
            .collect()
        )

    assert collect_sorted(
        read_texts_by_locator(expected_df.select("locator"), str(source_dir), "text")
    ) == collect_sorted(expected_df)
    assert expected_df.count() == 36


def test_batch_log_appends_idempotently_and_compacts_folders(spark, tmp_path):
    log = BatchLog(spark, tmp_path, fan_in=3)
    assert log.batch_count() == 0 and log.read("id long").isEmpty()
    for batch_id, num_active_folders in enumerate([1, 2, 1, 2, 3, 2, 3, 4, 1, 2]):
        for _ in range(2):
            log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert (
            log.batch_count() == batch_id + 1
            and len(log.unused_folders()) == batch_id + 1 - num_active_folders
        )
    assert sorted(
        row.id for row in BatchLog(spark, tmp_path, fan_in=3).read("id long").collect()
    ) == list(range(10))
    with pytest.raises(ValueError, match="cannot follow"):
        log.append(spark.range(1), 11)
