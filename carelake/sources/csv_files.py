"""Lossless CSV I/O with headers: null and '' stay distinct, and whitespace, quotes and line breaks are preserved."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.functions.columns import named
from carelake.operators.ordering import add_global_row_number
from carelake.operators.validation import MissingColumnsError
from carelake.sources.csv_splits import read_records
from carelake.sources.filesystem import Folder
from carelake.sources.listing import list_files, tasks_can_open

# RFC 4180 quoting. Null is an empty field and '' is a quoted empty field.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zstd?)$"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files, each with a header line. `mode` is a Spark save mode."""
    df.write.options(**_DIALECT, **_TIME_FORMATS, lineSep="\n").csv(path, mode=mode)


def _read_options() -> dict:
    # Spark reads any field equal to `nullValue` (default '') as null. With a random sentinel that appears in no
    # file, only unquoted empty fields are null.
    return {**_DIALECT, "nullValue": uuid.uuid4().hex}


def _csv_reader(spark: SparkSession, line_breaks: bool = True) -> DataFrameReader:
    return spark.read.options(**_read_options(), multiLine=line_breaks)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read the output of `write_csv`, optionally selecting `columns`. Fails on a malformed record or header."""
    df = (
        _csv_reader(spark)
        .options(lineSep="\n", enforceSchema=False, mode="FAILFAST")
        .csv(path, schema=schema)
    )
    return df.select(*columns) if columns else df


def export_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite `<name>.csv` in `output_dir` with a job's result and return the data read back from it."""
    path = f"{output_dir}/{name}.csv"
    write_csv(df, path, mode="overwrite")
    return read_export(df.sparkSession, path, df.schema)


def _normalize_column_name(header: str) -> str:
    return re.sub(r"\W+", "_", header.lower()).strip("_")


def _list_splittable_files(
    spark: SparkSession, path: str, split_bytes: int
) -> DataFrame | None:
    """Return the file listing if tasks can open the files, none is compressed and at least one needs splitting."""
    if (
        not tasks_can_open(spark, path)
        or Folder(spark, path).size_bytes() <= split_bytes
    ):
        return None
    files_df = list_files(spark, path)
    max_size, any_compressed = files_df.agg(
        F.max("size_bytes"),
        F.bool_or(F.col("file_path").rlike(_COMPRESSED_SUFFIX_PATTERN)),
    ).first()
    return files_df if (max_size or 0) > split_bytes and not any_compressed else None


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    line_numbers: bool = False,
    line_breaks: bool = True,
    split_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Read external CSV files that share one header. Fails if a file has a different header.

    Columns are matched by normalized header name, ignoring order, case and spacing: 'Sample ID ' matches `sample_id`.
    Columns not in `schema` are ignored and missing ones raise an error. `line_numbers` adds `line_no`, taken from the
    files if they have that column, or else a 1-based row number across the files in name order.

    Uncompressed files are read with one task per `split_bytes`, even if quoted values contain line breaks. This
    requires a second pass over the data; set `line_breaks=False` to skip it when there are no multiline values.
    """
    header_df = _csv_reader(spark, line_breaks).csv(path)
    raw_headers = header_df.columns
    headers = list(map(_normalize_column_name, header_df.columns))
    if line_numbers and "line_no" in headers:
        schema = f"line_no bigint, {schema}"
        line_numbers = False
    target_schema = StructType.fromDDL(schema)
    missing_columns = [name for name in target_schema.names if name not in headers]
    if missing_columns:
        raise MissingColumnsError(missing_columns)
    types_by_index = {
        headers.index(field.name): field.dataType for field in target_schema
    }
    file_schema = StructType(
        [
            StructField(name, types_by_index.get(i, StringType()))
            for i, name in enumerate(raw_headers)
        ]
    )
    if (
        line_breaks
        and (files_df := _list_splittable_files(spark, path, split_bytes)) is not None
    ):
        options = {name: str(value) for name, value in _read_options().items()}
        parsed = F.from_csv("record", file_schema.toDDL(), options)
        df = read_records(files_df, split_bytes).select(
            F.col("place").alias("_place"), F.inline(F.array(parsed))
        )
        sort_key = F.col("_place")
    else:
        # Spark renames blank and duplicate headers, so header validation would wrongly reject a single file.
        df = _csv_reader(spark, line_breaks).csv(
            path, schema=file_schema, enforceSchema=Folder(spark, path).is_file()
        )
        # Within a file block, monotonically increasing IDs follow line order.
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
    columns = [
        named(raw_headers[headers.index(name)]).alias(name)
        for name in target_schema.names
    ]
    if not line_numbers:
        return df.select(*columns)
    numbered_df = add_global_row_number(
        df.select(*columns, sort_key.alias("_place")), ["_place"], "line_no"
    )
    return numbered_df.select(
        (F.col("line_no") + 1).alias("line_no"), *target_schema.names
    )
