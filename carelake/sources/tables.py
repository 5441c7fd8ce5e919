"""Read and write tables stored as `<name>.parquet` in a data directory."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.runtime import run_concurrently
from carelake.sources.filesystem import Folder

# Maximum number of site IDs to push down as an IN filter. Larger sets use a semi join.
_MAX_SITE_FILTER_VALUES = 1000

# Column that orders a streamed table's rows by file arrival time.
LANDED = "landed"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table.

    Jobs with expensive per-row processing pass a unique column as `spread_by`. A table with fewer files than the
    cluster has cores is then repartitioned by that column; a larger table is read without a shuffle.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread_by and Folder(spark, path).file_count() < num_cores:
        return df.repartition(num_cores, spread_by)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an append-only table, reading existing files first and then new ones. Adds the `LANDED` column."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    df = reader.parquet(
        re.sub(r"\w$", r"[\g<0>]", path) if Folder(spark, path).is_file() else path
    )
    return df.withColumn(
        LANDED, df.metadataColumn("_metadata")["file_modification_time"]
    )


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` as a Parquet path if it contains a slash or ends in .parquet, else as a catalog table or view."""
    return (
        spark.read.parquet(source)
        if "/" in source or source.endswith(".parquet")
        else spark.table(source)
    )


def write_table(
    rows: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a job's result table in the `output` directory and return a DataFrame over the written files."""
    path = table_path(output, name)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame],
    output: str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Write several tables concurrently with `write_table`."""
    spark = next(iter(tables.values())).sparkSession
    partition_cols = partition_by or {}
    write_tasks = {
        name: partial(write_table, df, output, name, partition_cols.get(name, ()))
        for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or per-model results. Using Arrow keeps it in the JVM, with a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class ClinicTables:
    """Clinic database tables, unioned across all sites. IDs only reference rows with the same `site_id`.

    `loader` returns a table by name, e.g. `spark.table`. Each table is loaded lazily on first access.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = loader
        self.table = cache(loader)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "ClinicTables":
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def arriving_in(cls, spark: SparkSession, data_dir: str) -> "ClinicTables":
        """Read the directory's tables as streams; see `stream_table`."""
        return cls(partial(stream_table, spark, data_dir))

    def reopened(self) -> "ClinicTables":
        """Return a new instance that sees the current files. A loaded table keeps its original file listing."""
        return ClinicTables(self._load)

    def at_sites(self, sites_df: DataFrame) -> "ClinicTables":
        """Filter all tables to the `site_id` values in `sites_df`, so that scans can skip other sites' files."""
        site_ids_df = sites_df.select("site_id").distinct()
        site_ids = [
            site_id for (site_id,) in site_ids_df.head(_MAX_SITE_FILTER_VALUES + 1)
        ]
        if len(site_ids) > _MAX_SITE_FILTER_VALUES:
            return ClinicTables(
                lambda name: self.table(name).join(site_ids_df, "site_id", "left_semi")
            )
        site_filter = F.col("site_id").isin(site_ids)
        return ClinicTables(lambda name: self.table(name).where(site_filter))

    @property
    def persons(self) -> DataFrame:
        """One row per person registration."""
        return self.table("persons")

    @property
    def visits(self) -> DataFrame:
        """One row per visit; `patient_id` identifies the visit, not the person."""
        return self.table("visits")

    @property
    def investigations(self) -> DataFrame:
        """One row per test performed on a person."""
        return self.table("investigations")

    @property
    def hts_tests(self) -> DataFrame:
        """The HIV testing register; join to `investigations` for the person and result."""
        return self.table("hts_tests")

    @property
    def art_records(self) -> DataFrame:
        """One row per enrolment in antiretroviral therapy."""
        return self.table("art_records")
