"""Cleaning and deduplication of the lab extract, in which every value was entered manually."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import clean_name, normalize_key
from carelake.functions.dates import repair_date
from carelake.operators.dedupe import keep_first
from carelake.operators.ordering import add_running_totals
from carelake.sources.tables import write_table

_SAMPLE_KEY_COLUMNS = ("sample_id", "client_patient_id")


def deduplicate_samples(extract: DataFrame) -> DataFrame:
    """Keep the first row for each sample id and client; later rows are duplicate entries of the same sample."""
    return keep_first(extract, _SAMPLE_KEY_COLUMNS, ["line_no"])


def repaired_date_columns(current_year: int) -> list[Column]:
    """Return column expressions for the extract's repaired `birthdate` and `sample_date`."""
    return [
        repair_date("dob", current_year).alias("birthdate"),
        repair_date("date_sampled", current_year).alias("sample_date"),
    ]


def _assign_unique_sample_ids(extract: DataFrame) -> DataFrame:
    """Return each distinct sample's `line_no` and `sample_id`, suffixing duplicate ids with _1, _2 and so on."""
    samples = extract.groupBy(*_SAMPLE_KEY_COLUMNS).agg(
        F.min("line_no").alias("line_no")
    )
    occurrences = samples.select("sample_id", "line_no", F.lit(1).alias("n"))
    running_counts = add_running_totals(occurrences, ["sample_id"], ["line_no"], ["n"])
    suffix = F.when(
        F.col("total_n") > 1, F.format_string("_%d", "running_n")
    ).otherwise("")
    return running_counts.select(
        "line_no", F.concat("sample_id", suffix).alias("sample_id")
    )


def clean_extract(extract: DataFrame, current_year: int) -> DataFrame:
    """Return one row per sample, with a unique id and with identifiers, names and dates normalized for matching."""
    samples = extract.drop("sample_id").join(
        _assign_unique_sample_ids(extract), "line_no"
    )
    return samples.select(
        "line_no",
        "sample_id",
        normalize_key("client_sample_id").alias("request_key"),
        normalize_key("client_patient_id").alias("art_key"),
        clean_name("first_name").alias("first_name"),
        clean_name("middle_surname").alias("middle_name"),
        clean_name("third_surname").alias("last_name"),
        *repaired_date_columns(current_year),
        "sex",
        "date_of_dispatch",
        "result",
        "facility_id",
    )


def write_clean_extract(
    extract: DataFrame, current_year: int, output_path: str
) -> DataFrame:
    """Write the cleaned extract to `output_path` as Parquet to avoid recomputing it, and return the stored table."""
    return write_table(
        clean_extract(extract, current_year), output_path, "clean_lab_extract"
    )
