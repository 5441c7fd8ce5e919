"""Read and write Parquet folders in Spark's native bucketed layout.

Spark can join and aggregate bucketed data without a shuffle, but only gets bucketing metadata from a catalog. Each
folder is therefore registered as a temporary external table while it is written or opened. Dropping that table does
not delete any files.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.columns import quoted
from carelake.sources.filesystem import Folder

# The largest power of two within Spark's default bucket limit.
MAX_BUCKETS = 2**16


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by `keys` into `count` buckets."""

    keys: Sequence[str]
    count: int

    def number(self) -> Column:
        """Return each row's bucket ID. If count m divides count n, the ID for m equals the ID for n modulo m."""
        return F.pmod(F.hash(*self.keys), F.lit(self.count))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket, so rows are co-partitioned with the stored data."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new bucketed folder. Each task writes one file per bucket it has rows for, so call `deal` first."""
        spark = df.sparkSession
        with _temporary_table(spark) as table_name:
            df.write.bucketBy(self.count, *self.keys).saveAsTable(
                table_name, "parquet", path=Folder(spark, path).address()
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder created by `write` with the same bucket spec."""
        location = (
            Folder(spark, path).address().replace("\\", "\\\\").replace("'", "\\'")
        )
        clauses = f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {self.count} BUCKETS LOCATION '{location}'"
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {clauses}"
            )
            return spark.table(table_name)

    def narrow(self, bucketed_df: DataFrame, bucket_ids: Collection[int]) -> DataFrame:
        """Filter the result of `read` to the given buckets. Other files are pruned by name and never opened."""
        if len(bucket_ids) == self.count:
            return bucketed_df
        file_name = bucketed_df.metadataColumn("_metadata")["file_name"]
        bucket_id = F.substring_index(
            F.substring_index(file_name, "_", -1), ".", 1
        ).cast("int")
        bucket_mask = bytes(bucket in bucket_ids for bucket in range(self.count))
        return bucketed_df.where(
            F.substring(F.lit(bucket_mask), bucket_id + 1, 1) == F.lit(bytes([True]))
        )
