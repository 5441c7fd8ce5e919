"""Month-end compliance and integrity checks for the database backups submitted by sites."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import leading_date_iso_or_us
from carelake.functions.numbers import gibibytes
from carelake.sources.csv_files import export_csv
from carelake.sources.registry import deduplicate_registry

THIRD_QUARTER = {"july": 7, "august": 8, "september": 9}

# Backups submitted on or after this day of the month count as month-end backups.
MONTH_END_DAY = 25


def _filter_submissions_by_month(
    submissions: DataFrame, months: Mapping[str, int]
) -> DataFrame:
    parsed_df = submissions.select(
        "site_id", leading_date_iso_or_us("submission_date").alias("sent")
    )
    return parsed_df.where(
        F.col("site_id").isNotNull() & F.month("sent").isin(*months.values())
    )


def month_end_flags(
    submissions: DataFrame, months: Mapping[str, int] = THIRD_QUARTER
) -> DataFrame:
    """Return a 0/1 flag column per month for each site with at least one month-end backup. The year is ignored."""
    month_end_df = _filter_submissions_by_month(submissions, months).where(
        F.day("sent") >= MONTH_END_DAY
    )
    flag_columns = [
        F.max((F.month("sent") == month).cast("int")).alias(name)
        for name, month in months.items()
    ]
    return month_end_df.groupBy("site_id").agg(*flag_columns)


def run_compliance_report(
    submissions: DataFrame,
    facilities: DataFrame,
    output_dir: str,
    months: Mapping[str, int] = THIRD_QUARTER,
) -> DataFrame:
    """Export CSVs of month-end flags for all sites and for registered sites with their location. Return the latter."""
    flags_df = export_csv(
        month_end_flags(submissions, months), output_dir, "month_end_flags"
    )
    registered_df = flags_df.join(
        deduplicate_registry(facilities).withColumnRenamed("facility_id", "site_id"),
        "site_id",
    )
    return export_csv(registered_df, output_dir, "submission_compliance")


def summarize_monthly_submissions(
    submissions: DataFrame, months: Mapping[str, int] = THIRD_QUARTER
) -> DataFrame:
    """Return the last submission day, an on-time flag and the submission count for each site and month with backups."""
    month_keys = [
        F.year("sent").alias("submission_year"),
        F.month("sent").alias("submission_month"),
    ]
    last_day = F.max(F.day("sent"))
    return (
        _filter_submissions_by_month(submissions, months)
        .groupBy("site_id", *month_keys)
        .agg(
            last_day.alias("last_day"),
            (last_day >= MONTH_END_DAY).cast("int").alias("on_time"),
            F.count("*").alias("submissions"),
            (F.count("*") > 1).alias("repeated"),
        )
    )


def _is_site_dump(path: Column) -> Column:
    """Match SQL dump files, excluding working copies whose names start with 'modified'."""
    file_name = F.substring_index(path, "/", -1)
    return file_name.endswith(".sql") & ~file_name.startswith("modified")


def build_dump_inventory(listing: DataFrame) -> DataFrame:
    """Return the site dumps in a listing of `file_path` and `size_bytes`, such as the submission log or `list_files`.

    Only empty dumps are flagged as `corrupt`. `folder_gib` is the total size of all listed files, including non-dumps.
    """
    files = (
        listing.where(F.col("file_path").isNotNull())
        .groupBy("file_path")
        .agg(F.coalesce(F.max("size_bytes"), F.lit(0)).alias("size_bytes"))
    )
    total_size_gib = files.select(
        gibibytes(F.sum(F.col("size_bytes").cast("decimal(28,0)")))
    ).scalar()
    return files.where(_is_site_dump(F.col("file_path"))).select(
        "file_path",
        "size_bytes",
        gibibytes("size_bytes").alias("size_gib"),
        (F.col("size_bytes") <= 0).alias("corrupt"),
        total_size_gib.alias("folder_gib"),
    )
