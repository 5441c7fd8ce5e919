"""Distributed file listing and file access on executors, without collecting paths to the driver.

Tasks use PyArrow filesystems, which read credentials from the executor environment.
"""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.reshape import union_by_name
from carelake.runtime import (
    materialize_with_metrics,
    register_pickle_by_value,
    get_target_parallelism,
)
from carelake.sources.filesystem import Folder
from carelake.sources.tables import create_small_dataframe

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_ENTRIES = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "is_folder": pa.bool_()}
)


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether tasks can access the path's filesystem directly, without Spark's readers."""
    return Folder(spark, path).address().partition(":")[0] in _SCHEMES


def _resolve_filesystem(file_path: str) -> tuple[fs.FileSystem, str]:
    if file_path.startswith("/"):
        return fs.LocalFileSystem(), file_path
    scheme, host, path = re.fullmatch(
        r"(?s)(\w+):(?://)?([^/]*)(.*)", file_path
    ).groups()
    filesystem, root = fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}://{host}/")
    return filesystem, root.rstrip("/") + path


def open_in_task(file_path: str) -> io.BufferedReader:
    """Open a path returned by `list_files` for buffered binary reading."""
    filesystem, path = _resolve_filesystem(file_path)
    return io.BufferedReader(filesystem.open_input_file(path), 2**16)


def _list_directory_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for parent in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        filesystem, path = _resolve_filesystem(parent)
        entries = {parent: filesystem.get_file_info(path)}
        if not entries[parent].is_file:
            children = filesystem.get_file_info(fs.FileSelector(path))
            entries = {
                f"{parent}/{child.base_name}": child
                for child in children
                if child.base_name[0] not in "._"
            }
        sizes = [entry.size for entry in entries.values()]
        is_folder = [entry.type == fs.FileType.Directory for entry in entries.values()]
        yield pa.record_batch([list(entries), sizes, is_folder], schema=_ENTRIES)


def normalize_path(uri: Column) -> Column:
    """Convert a file URI from Spark's readers to the path format used by `list_files`."""
    return F.url_decode(
        F.replace(F.regexp_replace(uri, "^file:/+", "/"), F.lit("+"), F.lit("%2B"))
    )


def _list_with_spark(spark: SparkSession, folder: str) -> DataFrame:
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # Spark returns no rows for empty files, which callers need to detect, so get their paths from inputFiles().
    paths_df = create_small_dataframe(
        spark, ([uri] for uri in listing_df.inputFiles()), "address string"
    )
    sizes_df = listing_df.select(
        F.col("_metadata.file_path").alias("address"), "length"
    )
    grouped = union_by_name([paths_df, sizes_df]).groupBy(
        normalize_path(F.col("address")).alias("file_path")
    )
    return grouped.agg(F.max(F.zeroifnull("length")).alias("size_bytes"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `file_path` and `size_bytes` of all files, including empty ones, without opening them.

    Traversal is breadth-first, with each level's directories distributed across executors. As in Spark's readers, names
    starting with '.' or '_' are skipped. Falls back to Spark's listing if tasks cannot access the filesystem directly.
    """
    if not tasks_can_open(spark, folder):
        return _list_with_spark(spark, folder)
    root = re.sub("^file:/+", "/", Folder(spark, folder).address())
    dirs_df = create_small_dataframe(spark, [[root]], "file_path string")
    dir_count = 1
    file_dfs = []
    while dir_count:
        repartitioned_df = dirs_df.repartition(
            min(dir_count, get_target_parallelism(spark)), "file_path"
        )
        entries_df = repartitioned_df.mapInArrow(
            _list_directory_entries,
            "file_path string, size_bytes bigint, is_folder boolean",
        )
        entries_df, metrics = materialize_with_metrics(
            entries_df, folders=F.count_if("is_folder")
        )
        dirs_df = entries_df.where("is_folder")
        dir_count = metrics["folders"]
        file_dfs.append(entries_df.where(~F.col("is_folder")).drop("is_folder"))
    return union_by_name(file_dfs)


register_pickle_by_value(__name__)
