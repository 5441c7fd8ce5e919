"""Point lookups in a Parquet source by *locator*: a file path and a row index within that file.

Spark's reader cannot seek to a row index. Tasks instead use the file footer to find the row groups that contain the
requested rows and decode only those, so the cost depends on the rows requested, not on the size of the source.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import iter_group_batches
from carelake.llm.words import lengths_to_offsets
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.runtime import get_target_parallelism
from carelake.sources.listing import open_in_task, normalize_path, tasks_can_open

# A file's requested rows are split into spans of this many row indices, so a hot file is read by many tasks.
_SPAN_ROWS = 2**16
_DECODED_ROWS, _READ_BYTES = 256, 2**20
# Maximum number of files to list in a scan's file filter. Above this limit, all files are scanned.
_MAX_NAMED_FILES = 10_000


def row_locator(rows: DataFrame) -> Column:
    """Return a `locator` struct column with the file path and row index of each row in a Parquet source."""
    metadata = rows.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def read_rows(
    file: pq.ParquetFile, column: str, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield batches of (row indices, binary column values) for the sorted indices in `rows`, skipping any out of range.

    As in Spark, the column name is case-insensitive and a column missing from the file is read as null.
    """
    group_offsets = lengths_to_offsets(
        np.array(
            [file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)],
            int,
        )
    )
    rows = rows[rows < group_offsets[-1]]
    matching_names = [
        name for name in file.schema_arrow.names if name.lower() == column.lower()
    ]
    if not matching_names:
        yield rows, pa.nulls(len(rows), pa.binary())
        return
    resolved_name = column if column in matching_names else matching_names[0]
    for row_group in np.unique(
        np.searchsorted(group_offsets, rows, "right") - 1
    ).tolist():
        batch_start = group_offsets[row_group]
        last_row = rows[np.searchsorted(rows, group_offsets[row_group + 1]) - 1]
        for batch in file.iter_batches(
            _DECODED_ROWS, [row_group], [resolved_name], use_threads=False
        ):
            batch_rows = rows[
                slice(*np.searchsorted(rows, [batch_start, batch_start + len(batch)]))
            ]
            if len(batch_rows):
                yield batch_rows, batch[resolved_name].take(
                    batch_rows - batch_start
                ).cast(pa.binary())
            batch_start += len(batch)
            if batch_start > last_row:
                break


def _read_spans(
    column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for span in iter_group_batches(batches, ["file", "span"], bundle_rows=1):
        try:
            stream = open_in_task(span["path"][0].as_py())
        except FileNotFoundError:
            continue
        with stream, pq.ParquetFile(
            stream, buffer_size=_READ_BYTES, pre_buffer=False
        ) as file:
            for rows, texts in read_rows(file, column, span["row"].to_numpy()):
                yield pa.record_batch(
                    {
                        "file": pa.repeat(span["file"][0], len(rows)),
                        "row": rows,
                        "text": texts,
                    }
                )


def _scan_by_locators(locators_df: DataFrame, source: str, column: str) -> DataFrame:
    source_df = locators_df.sparkSession.read.schema(f"`{column}` string").parquet(
        source
    )
    texts_df = source_df.select(row_locator(source_df), F.col(column).alias("text"))
    files = (
        locators_df.select("locator.file")
        .distinct()
        .limit(_MAX_NAMED_FILES + 1)
        .toArrow()["file"]
        .to_pylist()
    )
    if len(files) <= _MAX_NAMED_FILES:
        texts_df = texts_df.where(F.col("locator.file").isin(files))
    return lookup_join(
        texts_df, broadcast_if_small(locators_df), ["locator"], "left_semi"
    )


def read_texts_by_locator(
    locators_df: DataFrame, source: str, column: str
) -> DataFrame:
    """Read `column` of `source` as `text` for each of the distinct locators. Rows that no longer exist are omitted.

    On file systems that only Spark's readers can open, falls back to scanning the files that contain requested rows.
    """
    spark = locators_df.sparkSession
    if not tasks_can_open(spark, source):
        return _scan_by_locators(locators_df, source, column)
    spans_df = locators_df.select("locator.*").withColumn(
        "span", F.floor(F.col("row") / _SPAN_ROWS)
    )
    partitioned_df = spans_df.repartition(
        get_target_parallelism(spark), "file", "span"
    ).sortWithinPartitions("file", "row")
    with_path_df = partitioned_df.withColumn("path", normalize_path(F.col("file")))
    texts_df = with_path_df.mapInArrow(
        partial(_read_spans, column), "file string, row long, text binary"
    )
    return texts_df.select(
        F.struct("file", "row").alias("locator"),
        F.col("text").cast("string").alias("text"),
    )
