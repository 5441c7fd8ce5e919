"""The HIV testing visit mart, built from the clinics' testing register and keyed by site and register number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import age_in_years
from carelake.marts.table import LoadReport, MartTable
from carelake.operators.joins import lookup_join
from carelake.sources.tables import ClinicTables

VISIT_KEY = ("site_id", "hts_number")

# Snapshot rows have no sequence number, so any change message takes precedence over them.
VISIT_VERSION_COLUMNS = ("last_seq", "event_date", "hts_id")


def get_visit_table(spark: SparkSession, path: str) -> MartTable:
    """Return the visit mart table stored at `path`."""
    return MartTable(spark, path, VISIT_KEY, load_time_column="date_created")


def enrich_visits(
    register: DataFrame, investigations: DataFrame, persons: DataFrame
) -> DataFrame:
    """Build mart rows by adding the test result, person and age to register rows, which must include `last_seq`."""
    visits_df = register.select(
        *VISIT_KEY,
        F.col("test_time").alias("event_date"),
        "laboratory_investigation_id",
        "date_of_hiv_test",
        F.col("purpose").alias("reason_for_hiv_test"),
        F.col("approach").alias("hts_approach"),
        F.col("model").alias("hts_model"),
        "hts_type",
        "hts_id",
        "last_seq",
    )
    result_lookup = investigations.select(
        "site_id",
        F.col("person_investigation_id").alias("laboratory_investigation_id"),
        "person_investigation_id",
        F.col("person_id").alias("tested_person"),
        F.col("result").alias("hts_test_result"),
    )
    person_lookup = persons.select(
        "site_id",
        F.col("person_id").alias("tested_person"),
        "person_id",
        "birthdate",
        "sex",
    )
    visit_results_df = lookup_join(
        visits_df, result_lookup, ["site_id", "laboratory_investigation_id"]
    )
    return lookup_join(
        visit_results_df, person_lookup, ["site_id", "tested_person"]
    ).select(
        *VISIT_KEY,
        "event_date",
        "person_investigation_id",
        "person_id",
        "birthdate",
        "sex",
        "date_of_hiv_test",
        "reason_for_hiv_test",
        "hts_test_result",
        "hts_approach",
        "hts_model",
        "hts_type",
        age_in_years("birthdate", "event_date").alias("age_at_visit"),
        "last_seq",
        "hts_id",
    )


def load_visit_snapshot(clinic_tables: ClinicTables, target_path: str) -> LoadReport:
    """Load a snapshot of the register into the mart at `target_path`.

    Rows without a test time or register number are skipped and counted as `set_aside`.
    """
    hts_number = F.when(F.col("test_time").isNotNull(), F.col("hts_number"))
    register = clinic_tables.hts_tests.withColumns(
        {"hts_number": hts_number, "last_seq": F.lit(None).cast("bigint")}
    )
    visits_df = enrich_visits(
        register, clinic_tables.investigations, clinic_tables.persons
    )
    return get_visit_table(register.sparkSession, target_path).overwrite(
        visits_df, VISIT_VERSION_COLUMNS
    )
