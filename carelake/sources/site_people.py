"""Read person records from all site directories, including older sites that have no client profile table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.joins import lookup_join
from carelake.sources.site_folders import SiteFolders

SITE_TABLE_SCHEMAS = {
    "person": "person_id string, firstname string, lastname string, birthdate date",
    "profile": "person_id string, client_profile string, profile_date date",
}


def scan_site_people(spark: SparkSession, root: str) -> DataFrame:
    """Return each person under `root`, with their profile row count and whether their site has a profile table."""
    site_folders = SiteFolders(spark, root, SITE_TABLE_SCHEMAS)
    profile_counts_df = (
        site_folders.table("profile")
        .groupBy("person_id", "site_id")
        .agg(F.count("*").alias("profile_rows"))
    )
    profile_sites_df = site_folders.sites_with("profile").withColumn(
        "has_profile_table", F.lit(True)
    )
    persons_df = lookup_join(
        site_folders.table("person"), profile_sites_df, ["site_id"]
    ).join(profile_counts_df, ["person_id", "site_id"], "left")
    return persons_df.fillna({"has_profile_table": False, "profile_rows": 0})
