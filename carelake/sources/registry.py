"""Facility registry lookups that map a facility code to its facility, district and province."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.dedupe import keep_first
from carelake.operators.joins import lookup_join

LOCATION_COLUMNS = ("facility", "district", "province")


def deduplicate_registry(facilities_df: DataFrame) -> DataFrame:
    """Deduplicate the registry by space-trimmed `facility_id`, keeping the row with the lowest `line_no`."""
    trimmed_df = facilities_df.select(
        F.trim("facility_id").alias("facility_id"), *LOCATION_COLUMNS, "line_no"
    )
    return keep_first(
        trimmed_df.where(F.col("facility_id").isNotNull()), ["facility_id"], ["line_no"]
    ).drop("line_no")


def add_facility_location(
    df: DataFrame, facilities_df: DataFrame, join_key: str = "site_id"
) -> DataFrame:
    """Add facility, district and province by joining on `join_key`. All three are '' for unmatched rows."""
    locations_df = (
        deduplicate_registry(facilities_df)
        .withColumnRenamed("facility_id", join_key)
        .withColumn("_listed", F.lit(True))
    )
    location_cols = [
        F.when(F.col("_listed"), F.col(name)).otherwise("").alias(name)
        for name in LOCATION_COLUMNS
    ]
    return lookup_join(df, locations_df, [join_key]).select(*df.columns, *location_cols)
