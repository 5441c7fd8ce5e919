"""Predefined surveillance queries over a data directory. Most add each site's facility, district and province."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import AS_OF_DATE
from carelake.runtime import new_scratch_path
from carelake.sources.csv_files import export_csv
from carelake.sources.registry import LOCATION_COLUMNS, add_facility_location
from carelake.sources.tables import ClinicTables, read_table, write_table
from carelake.surveillance import diagnoses, events, families, people
from carelake.surveillance.risk_answers import pivot_risk_answers


def _join_facility_location(
    spark: SparkSession, data_dir: str, df: DataFrame, join_key: str = "site_id"
) -> DataFrame:
    return add_facility_location(
        df, read_table(spark, data_dir, "facilities"), join_key
    )


def _derive_with_location(
    spark: SparkSession,
    data_dir: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return _join_facility_location(
        spark, data_dir, transform(read_table(spark, data_dir, table))
    )


def first_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's first HIV diagnosis at a site, with its source register."""
    return _join_facility_location(
        spark,
        data_dir,
        diagnoses.get_first_diagnoses(ClinicTables.in_folder(spark, data_dir)),
    )


def positive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first diagnosis with its first three test kit results and the risk answers from that visit."""
    profiles = _join_facility_location(
        spark,
        data_dir,
        diagnoses.build_diagnosis_profiles(ClinicTables.in_folder(spark, data_dir)),
    )
    return write_table(
        profiles, new_scratch_path(spark, "profiles"), "positive_profile"
    ).drop(*LOCATION_COLUMNS)


def negative_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative HIV tests from the testing register, screening forms and investigations."""
    return _join_facility_location(
        spark,
        data_dir,
        diagnoses.negative_results(ClinicTables.in_folder(spark, data_dir)),
    )


def kit_runs_with_final_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per test kit run, with its investigation's final result and person."""
    return diagnoses.explode_kit_runs(read_table(spark, data_dir, "investigations"))


def sexual_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sexual history forms to one column per question, export them to CSV and return the exported rows."""
    forms = pivot_risk_answers(read_table(spark, data_dir, "visits"))
    return export_csv(forms, new_scratch_path(spark, "forms"), "sexual_history")


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered person, with one identifier, one phone number and the latest client profile."""
    return _derive_with_location(spark, data_dir, "persons", people.person_details)


def lab_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic laboratory requests joined to their person and treatment records."""
    return people.get_laboratory_requests(ClinicTables.in_folder(spark, data_dir))


def site_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's facility and last activity, from its latest visit at or before `AS_OF_DATE`."""
    return _join_facility_location(
        spark,
        data_dir,
        people.last_activity(read_table(spark, data_dir, "visits"), AS_OF_DATE),
        "facility_id",
    )


def infant_to_mother(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infants who tested HIV positive by age two, with their mothers' tests and treatment records."""
    return families.infants_with_mothers(ClinicTables.in_folder(spark, data_dir))


def mother_to_infant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mothers who tested HIV positive while pregnant or breastfeeding, with their births and children."""
    return families.link_mothers_to_infants(ClinicTables.in_folder(spark, data_dir))


def art_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return antiretroviral therapy enrolments, one per person and start date."""
    return _derive_with_location(spark, data_dir, "art_records", events.enrolments)


def art_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regimen and status changes, one per person and day."""
    return _derive_with_location(spark, data_dir, "art_records", events.regimen_changes)


def who_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinical stages and follow-up outcomes, one per person and day."""
    return _derive_with_location(spark, data_dir, "art_records", events.clinical_stages)


def transfer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers out of a site, one per person and day."""
    return _derive_with_location(spark, data_dir, "art_records", events.transfers)


def art_visit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment visits with recoded TB status, one per person and visit time."""
    return _derive_with_location(spark, data_dir, "visits", events.treatment_visits)


def tb_screening_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TB symptom screenings, one per person and visit time."""
    return _derive_with_location(spark, data_dir, "visits", events.tb_screenings)


def notification_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case notifications, one per person and day."""
    return _derive_with_location(spark, data_dir, "persons", events.notifications)


def tb_treatment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TB treatment starts and outcomes, one per person and day."""
    return _derive_with_location(spark, data_dir, "persons", events.tb_treatments)


def lab_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viral load, CD4 and recency results, one per person, test and day."""
    return _derive_with_location(
        spark, data_dir, "investigations", events.laboratory_tests
    )
