"""Split CSV files into records in parallel, even when quoted values contain line breaks.

A line break ends a record only outside quotes, and a task that starts mid-file does not know its quote state. Files
are therefore read in two passes. The first computes each split's ending quote state for both possible starting states.
A window over those summaries, one row per split, resolves the actual starting states. The second pass emits the
records that begin in each split.
"""

import codecs
import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.runtime import materialize_with_metrics, register_pickle_by_value
from carelake.sources.listing import open_in_task

_QUOTE, _COMMA, _LINE_FEED = b'",\n'
_READ_AHEAD_BYTES = 2**16
_RECORD_SCHEMA = "file_path string, start bigint, number bigint, record binary"
_SPLIT_SUMMARY_SCHEMA = "file_path string, start bigint, header string, quoted_at_end boolean, quoted_at_end_if_so_at_start boolean"


def quote_state_at_line_ends(
    data: bytes, starts_quoted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset of each line in `data` and whether it is inside quotes. `data` must hold complete lines.

    Only odd-length runs of quotes affect the state. A run after a comma or line break opens or closes a value. Any
    other run closes a value or is a literal quote, as in `5" nail`; either way, what follows is outside quotes.
    """
    byte_array = np.frombuffer(b"\n" + data, np.uint8)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(byte_array == _QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    odd_run_starts = run_starts[(run_ends - run_starts) % 2 == 1]
    is_toggle = np.isin(byte_array[odd_run_starts - 1], [_COMMA, _LINE_FEED])
    run_indices = np.arange(len(odd_run_starts))
    last_reset_index = np.maximum.accumulate(
        np.where(is_toggle, -1 - starts_quoted, run_indices)
    )
    in_quotes = np.append(starts_quoted, (run_indices - last_reset_index) % 2 == 1)
    line_ends = np.union1d(np.flatnonzero(byte_array == _LINE_FEED)[1:], [len(data)])
    return line_ends, in_quotes[np.searchsorted(odd_run_starts, line_ends, "right")]


def _read_complete_lines(file: io.BufferedReader, size: int) -> bytes:
    data = file.read(max(size, 0))
    return data + file.readline() if data and not data.endswith(b"\n") else data


def _read_split_lines(file: io.BufferedReader, start: int, size: int) -> bytes:
    """Read the lines that begin within `size` bytes from offset `start`."""
    if start:
        file.seek(start - 1)
        file.readline(size + 1)
    data = _read_complete_lines(file, start + size - file.tell())
    return data if start else data.removeprefix(codecs.BOM_UTF8)


def _summarize_split(file_path: str, start: int, size: int) -> dict:
    with open_in_task(file_path) as file:
        data = _read_split_lines(file, start, size)
    first_line = data.partition(b"\n")[0].decode(errors="replace").lower()
    return {
        "file_path": file_path,
        "start": start,
        "header": "" if start else repr(list(csv.reader([first_line]))),
        "quoted_at_end": quote_state_at_line_ends(data, False)[1][-1],
        "quoted_at_end_if_so_at_start": quote_state_at_line_ends(data, True)[1][-1],
    }


def _read_split_records(
    file_path: str, start: int, size: int, starts_quoted: bool
) -> pa.Array:
    """Read the records that begin in a split, including line endings. The last one may extend past the split."""
    with open_in_task(file_path) as file:
        chunks = [_read_split_lines(file, start, size)]
        line_ends, in_quotes = quote_state_at_line_ends(chunks[0], starts_quoted)
        record_starts = np.append(0, line_ends[:-1])[
            ~np.append(starts_quoted, in_quotes[:-1])
        ]
        while (
            len(record_starts)
            and in_quotes[-1]
            and (next_chunk := _read_complete_lines(file, _READ_AHEAD_BYTES))
        ):
            line_ends, in_quotes = quote_state_at_line_ends(next_chunk, True)
            in_quotes = (
                in_quotes if in_quotes.all() else in_quotes[: in_quotes.argmin() + 1]
            )
            chunks.append(next_chunk[: line_ends[len(in_quotes) - 1]])
    data = b"".join(chunks)
    buffers = [
        None,
        pa.py_buffer(np.append(record_starts, len(data))),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(record_starts), buffers).cast(
        pa.binary()
    )


def read_records(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Read each `record` of the uncompressed, comma-separated files from `list_files`, except headers and blank lines.

    `place` sorts records by file path, then by position in the file. Raises ValueError if the headers differ.
    """

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [_summarize_split(**split, size=split_bytes)]
            )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            records = _read_split_records(**split, size=split_bytes)
            split_columns = {
                name: pa.repeat(split[name], len(records))
                for name in ("file_path", "start")
            }
            yield pa.record_batch(
                {**split_columns, "number": np.arange(len(records)), "record": records}
            )

    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    ).alias("start")
    splits_df = files_df.where(F.col("size_bytes") > 0).select(
        "file_path", split_offsets
    )
    num_partitions = max(1, splits_df.count())
    header = F.nullif(F.col("header"), F.lit(""))
    summaries_df = splits_df.repartition(num_partitions).mapInArrow(
        summarize_splits, _SPLIT_SUMMARY_SCHEMA
    )
    summaries_df, headers = materialize_with_metrics(
        summaries_df, first=F.min(header), last=F.max(header)
    )
    if headers["first"] != headers["last"]:
        raise ValueError(
            f"The files have different headers: {headers['first']} and {headers['last']}"
        )

    # A split whose ending state is independent of its starting state resets the quote state, so earlier splits don't
    # matter. Any other split preserves or flips the state.
    file_window = Window.partitionBy("file_path").orderBy("start")
    resets_state = F.col("quoted_at_end") == F.col("quoted_at_end_if_so_at_start")
    segments_df = summaries_df.withColumn(
        "stretch", F.count_if(resets_state).over(file_window)
    )
    flip_count = F.count_if("quoted_at_end").over(
        Window.partitionBy("file_path", "stretch").orderBy("start")
    )
    starts_quoted = (
        F.lag(F.col("flips") % 2 == 1, default=False)
        .over(file_window)
        .alias("starts_quoted")
    )
    resolved_df = segments_df.withColumn("flips", flip_count).select(
        "file_path", "start", starts_quoted
    )

    records_df = resolved_df.repartition(num_partitions).mapInArrow(
        extract_records, _RECORD_SCHEMA
    )
    text = F.make_valid_utf8(F.col("record").cast("string"))
    # Match Spark's CSV reader, which also normalizes the file's line endings to LF inside values.
    normalized_text = F.when(
        text.endswith("\r\n"), F.replace(text, F.lit("\r\n"), F.lit("\n"))
    ).otherwise(text)
    data_df = records_df.where((F.col("start") > 0) | (F.col("number") > 0))
    sort_key = F.struct("file_path", "start", "number").alias("place")
    return data_df.select(
        sort_key, F.rtrim(normalized_text, F.lit("\n")).alias("record")
    ).where(F.col("record") != "")


register_pickle_by_value(__name__)
