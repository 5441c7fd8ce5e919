"""Read and write site databases as partitioned Parquet: `<root>/site_id=<site>/table=<name>/*.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.operators.reshape import union_by_name
from carelake.runtime import get_target_parallelism

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary, site_id string, table string"


def write_site_folders(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write multi-site tables to a new root, partitioned by `site_id` and table. Empty partitions are not created."""
    combined_df = union_by_name(
        df.withColumn("table", F.lit(name)) for name, df in tables.items()
    )
    # Range partitioning keeps a small site in one file and splits a large one across several tasks.
    repartitioned_df = combined_df.repartitionByRange(
        get_target_parallelism(combined_df.sparkSession),
        "site_id",
        "table",
        F.xxhash64(*combined_df.columns),
    )
    repartitioned_df.write.partitionBy("site_id", "table").parquet(root)


class SiteFolders:
    """Reader that exposes per-site directories as multi-site tables with explicit schemas.

    Columns with the same name must have the same type in every table. A site that lacks a table adds no rows to it.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        self._schemas = {
            name: StructType.fromDDL(schema) for name, schema in schemas.items()
        }
        fields = {
            field.name: field for schema in self._schemas.values() for field in schema
        }
        merged_schema = (
            StructType(list(fields.values()))
            .add("site_id", "string")
            .add("table", "string")
        )
        self._root = root
        self._files = spark.read.schema(merged_schema).parquet(root)

    def table(self, name: str) -> DataFrame:
        """Return the table's rows for all sites, with `site_id` read from the partition path as a string."""
        df = self._files.where(F.col("table") == name)
        return df.select(
            F.coalesce("site_id", F.lit("")).alias("site_id"),
            *self._schemas[name].names
        )

    def sites_with(self, name: str) -> DataFrame:
        """Return the `site_id` of each site that has the table, even if it is empty."""
        # The binaryFile source returns one row per file without opening it.
        reader = self._files.sparkSession.read.format("binaryFile").schema(
            _LISTING_SCHEMA
        )
        files_df = reader.load(self._root).where(F.col("table") == name)
        return files_df.select(
            F.coalesce("site_id", F.lit("")).alias("site_id")
        ).distinct()
