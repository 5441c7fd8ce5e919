"""HIV diagnoses: each person's first positive test, and all negative tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import recode
from carelake.functions.columns import ColumnOrName, as_column
from carelake.functions.lists import array_sort_by
from carelake.operators.dedupe import CandidateSource, coalesce_sources
from carelake.operators.joins import lookup_join
from carelake.operators.reshape import union_by_name
from carelake.runtime import materialize
from carelake.sources.tables import ClinicTables
from carelake.surveillance.risk_answers import RISK_QUESTIONS, get_first_response

PERSON = ("site_id", "person_id")

# Raw values as stored by the clinic software.
POSITIVE_RESULT = "POSITIVE"
NEGATIVE_RESULTS = ("Negative", "NEGATIVE", "NEG", "Neg")
CONFIRMATORY_PURPOSE = "Retesting for ART initiation"

_YES_NO_LABELS = {1: "YES", 0: "NO"}
_KIT_COLUMNS = ("test_one", "test_two", "test_three")


def join_testing_register(
    hts_tests_df: DataFrame, investigations_df: DataFrame
) -> DataFrame:
    """Inner join the testing register to the given investigations, keeping the columns of both."""
    register_df = hts_tests_df.withColumnRenamed(
        "laboratory_investigation_id", "person_investigation_id"
    )
    return lookup_join(
        register_df, investigations_df, ["site_id", "person_investigation_id"], "inner"
    )


def _event_columns(source: str, time_col: ColumnOrName) -> list[ColumnOrName]:
    return [
        *PERSON,
        F.lit(source).alias("source"),
        as_column(time_col).cast("timestamp_ntz").alias("event_date"),
    ]


def get_first_diagnoses(
    clinic: ClinicTables, extra_test_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per diagnosed person and site, from the highest-priority source with a diagnosis date.

    The priority order is the earliest positive test in the testing register (excluding retests before treatment), the
    first case notification, then the first treatment record. If a source's selected record has no date, the next source
    is used. `extra_test_cols` are additional columns to keep from the selected test and its investigation.
    """
    diagnostic_tests_df = clinic.hts_tests.where(
        F.col("purpose") != CONFIRMATORY_PURPOSE
    )
    positive_tests_df = join_testing_register(
        diagnostic_tests_df,
        clinic.investigations.where(F.col("result") == POSITIVE_RESULT),
    )
    notified_test_date = F.get(F.col("notifications.date_of_hiv_test"), 0)
    notifications_df = clinic.persons.where(notified_test_date.isNotNull())
    sources = [
        CandidateSource(
            positive_tests_df.select(
                *_event_columns("hts", "test_time"), "hts_id", *extra_test_cols
            ),
            ["event_date", "hts_id"],
        ),
        CandidateSource(
            notifications_df.select(*_event_columns("cbs", notified_test_date)),
            ["event_date"],
        ),
        CandidateSource(
            clinic.art_records.select(
                *_event_columns("ART", "date_of_hiv_test"), "art_id"
            ),
            ["art_id"],
        ),
    ]
    return (
        coalesce_sources(sources, PERSON, "event_date")
        .where(F.col("person_id").isNotNull())
        .drop("art_id")
    )


def build_diagnosis_profiles(clinic: ClinicTables) -> DataFrame:
    """Enrich `get_first_diagnoses` with register fields, the first three kit results and the visit's risk answers."""
    kit_results = array_sort_by("runs", lambda run: [run["run_time"]])["result"]
    detail_cols: dict[str, Column] = {
        **{name: F.col(name) for name in ("hts_number", "purpose", "entry_point")},
        **{
            flag: recode(flag, _YES_NO_LABELS)
            for flag in ("client_already_positive", "pregnant")
        },
        **{
            name: F.get(kit_results, position)
            for position, name in enumerate(_KIT_COLUMNS)
        },
    }
    answer_cols: dict[str, Column] = {
        "sexually_active": recode("sexual_history.sexually_active", _YES_NO_LABELS),
        **{
            name: get_first_response(F.col("sexual_history.answers"), question)
            for name, question in RISK_QUESTIONS.items()
        },
    }
    diagnoses_df = get_first_diagnoses(
        clinic,
        ["patient_id", *(column.alias(name) for name, column in detail_cols.items())],
    )
    answers_df = clinic.visits.where(F.col("sexual_history").isNotNull()).withColumns(
        answer_cols
    )
    join_keys = [*PERSON, "patient_id"]
    profiles_df = lookup_join(
        diagnoses_df, answers_df.select(*join_keys, *answer_cols), join_keys
    )
    return profiles_df.select(
        *PERSON, "source", "event_date", *detail_cols, *answer_cols
    )


def negative_results(clinic: ClinicTables) -> DataFrame:
    """Return negative HIV tests from the register and screening forms, plus investigations for people in neither."""

    def select_events(
        df: DataFrame, source: str, id_col: str, time_col: str
    ) -> DataFrame:
        return df.select(
            F.col(id_col).alias("source_id"), *_event_columns(source, time_col)
        )

    investigations_df = clinic.investigations.where(
        (F.col("test") == "HIV") & F.col("result").isin(*NEGATIVE_RESULTS)
    )
    investigations_df = materialize(
        investigations_df.select("person_investigation_id", *PERSON, "test_date")
    )
    screenings_df = clinic.visits.where(
        F.col("hts_screening.result").isin(*NEGATIVE_RESULTS)
    )
    register_events_df = select_events(
        join_testing_register(clinic.hts_tests, investigations_df),
        "hts",
        "hts_id",
        "test_time",
    )
    screening_events_df = select_events(
        screenings_df, "HTS Screening", "patient_id", "hts_screening.date_last_tested"
    )
    primary_events_df = materialize(
        union_by_name([register_events_df, screening_events_df])
    )
    investigation_events_df = select_events(
        investigations_df, "Investigation", "person_investigation_id", "test_date"
    )
    fallback_events_df = lookup_join(
        investigation_events_df,
        primary_events_df.select(*PERSON).distinct(),
        PERSON,
        "left_anti",
    )
    return union_by_name([primary_events_df, fallback_events_df]).select(
        "source", "source_id", *PERSON, "event_date"
    )


def explode_kit_runs(investigations_df: DataFrame) -> DataFrame:
    """Return one row per test kit run, with the final result of its investigation."""
    runs_df = investigations_df.select(
        "*", F.posexplode("runs").alias("position", "run")
    )
    return runs_df.select(
        "person_investigation_id",
        (F.col("position") + 1).alias("run_no"),
        *PERSON,
        "test",
        "run.run_time",
        F.col("run.result").alias("run_result"),
        F.col("result").alias("final_result"),
    )
