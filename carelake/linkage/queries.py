"""Predefined linkage queries over a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.defaults import AS_OF_DATE
from carelake.linkage import reports, tiers
from carelake.linkage.cascade import link_extract, match_samples, run_linkage
from carelake.linkage.extract import (
    deduplicate_samples,
    repaired_date_columns,
    write_clean_extract,
)
from carelake.runtime import new_scratch_path
from carelake.sources.registry import add_facility_location
from carelake.sources.tables import ClinicTables, read_table
from carelake.surveillance.diagnoses import get_first_diagnoses


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ClinicTables]:
    return read_table(spark, data_dir, "lab_results"), ClinicTables.in_folder(
        spark, data_dir
    )


def _link_by_tier(
    spark: SparkSession,
    data_dir: str,
    build_tier: Callable[[ClinicTables], tiers.Tier],
    extra_column: str,
) -> DataFrame:
    extract, clinic = _inputs(spark, data_dir)
    return match_samples(deduplicate_samples(extract), [build_tier(clinic)]).select(
        "line_no", "site_id", "person_id", extra_column
    )


def repair_extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired birth date and sample date for every row of the lab extract."""
    return read_table(spark, data_dir, "lab_results").select(
        "line_no", *repaired_date_columns(AS_OF_DATE.year)
    )


def clean_lab_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean the lab extract, assign unique sample ids, and return the stored table."""
    return write_clean_extract(
        read_table(spark, data_dir, "lab_results"),
        AS_OF_DATE.year,
        new_scratch_path(spark, "extract"),
    )


def link_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link samples to investigations at their own facility by request number."""
    return _link_by_tier(spark, data_dir, tiers.request_tier, "person_investigation_id")


def link_by_art_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link samples to people by ART number."""
    return _link_by_tier(spark, data_dir, tiers.art_number_tier, "candidate_sites")


def link_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link samples to people by name, sex and birth date."""
    return _link_by_tier(
        spark,
        data_dir,
        partial(tiers.demographics_tier, current_year=AS_OF_DATE.year),
        "candidate_sites",
    )


def link_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample with the person matched by the highest-confidence tier, if any."""
    links = run_linkage(
        *_inputs(spark, data_dir), AS_OF_DATE.year, new_scratch_path(spark, "linkage")
    ).links
    dispatch_date = F.col("date_of_dispatch").alias("dispatch_date")
    return links.select(
        "line_no",
        "tier",
        "site_id",
        "person_id",
        "sample_date",
        dispatch_date,
        "result",
    )


def linkage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-site counts of diagnosed people and of people linked by each tier."""
    extract, clinic = _inputs(spark, data_dir)
    rates = reports.compute_site_linkage_rates(
        link_extract(extract, clinic, AS_OF_DATE.year), get_first_diagnoses(clinic)
    )
    return add_facility_location(rates, read_table(spark, data_dir, "facilities"))


def repeated_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sample ids in the lab extract and whether their rows are consistent."""
    return reports.audit_sample_ids(read_table(spark, data_dir, "lab_results"))


def art_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ART numbers are duplicated, shared between people, or present in the lab extract."""
    extract, clinic = _inputs(spark, data_dir)
    return reports.audit_art_numbers(clinic.art_records, extract)


def case_viral_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each diagnosed person's clinic and linked viral loads to show what linkage adds."""
    extract, clinic = _inputs(spark, data_dir)
    links = link_extract(extract, clinic, AS_OF_DATE.year)
    return reports.build_viral_load_histories(
        get_first_diagnoses(clinic), clinic.investigations, links
    )
