"""Care event tables, deduplicated by site, person and `event_date`, keeping the last entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import recode
from carelake.functions.columns import ColumnOrName
from carelake.functions.lists import array_min_by, nulls_last
from carelake.operators.dedupe import keep_first, keep_last
from carelake.operators.reshape import union_by_name
from carelake.surveillance.diagnoses import PERSON

EVENT = (*PERSON, "event_date")

VIRAL_LOAD = "Viral Load"
CD4_COUNT = "CD4 Count"
RECENCY = "HIV-1 Rapid Recency"

# Map the clinic software's TB screening labels to surveillance labels. The misspelling matches the source data.
TB_SUSPECTED = "Suspect or Presumptive"
TB_CLEAR = "Screened with no signs"
TB_STATUS_WORDING = {
    "Presumptive-if there are signs": TB_SUSPECTED,
    "Screened and has no signs": TB_CLEAR,
    "Tb status not assesssed": "",
}


def get_first_status() -> Column:
    """Return a treatment record's earliest status entry, which describes initiation. Null dates sort first."""
    return array_min_by("statuses", lambda status: [status["status_date"]])


def _extract_list_events(
    df: DataFrame, array_col: str, date_field: str, *id_cols: str
) -> DataFrame:
    """Explode an array column into events and deduplicate, keeping the highest `id_cols`, then the last element."""
    exploded = df.select(
        *PERSON, *id_cols, F.posexplode(array_col).alias("position", "entry")
    )
    events = exploded.select(
        *PERSON,
        F.col("entry")[date_field].alias("event_date"),
        *id_cols,
        "entry.*",
        "position",
    )
    return keep_last(events.drop(date_field), EVENT, [*id_cols, "position"]).drop(
        "position"
    )


def _extract_form_events(
    visits: DataFrame, form_col: str, *fields: ColumnOrName
) -> DataFrame:
    """Extract events from a visit form and deduplicate, keeping the highest visit ID (`patient_id`)."""
    visits_with_form = visits.where(F.col(form_col).isNotNull())
    events = visits_with_form.select(
        *PERSON, F.col("visit_time").alias("event_date"), *fields, "patient_id"
    )
    return keep_last(events, EVENT, ["patient_id"]).drop("patient_id")


def enrolments(art_records: DataFrame) -> DataFrame:
    """Return antiretroviral therapy (ART) enrolments with their earliest status."""
    events = art_records.withColumn("first", get_first_status()).select(
        *PERSON,
        F.col("start_date").alias("event_date"),
        "art_id",
        "art_number",
        "art_cohort_number",
        "date_enrolled",
        F.col("first.status_date").alias("initiation_date"),
        "first.regimen",
        "first.art_initiation_category",
    )
    return keep_last(events, EVENT, ["art_id"])


def regimen_changes(art_records: DataFrame) -> DataFrame:
    """Return regimen and treatment status changes."""
    return _extract_list_events(art_records, "statuses", "status_date", "art_id")


def clinical_stages(art_records: DataFrame) -> DataFrame:
    """Return WHO clinical stages and follow-up outcomes."""
    return _extract_list_events(art_records, "who_stages", "stage_date", "art_id")


def transfers(art_records: DataFrame) -> DataFrame:
    """Return transfers out of a site."""
    return _extract_list_events(art_records, "transfers", "transfer_out_date", "art_id")


def notifications(persons: DataFrame) -> DataFrame:
    """Return notifications from the case register."""
    events = _extract_list_events(persons, "notifications", "notified_date")
    return events.select(*EVENT, F.lit("Yes").alias("notified"), "been_on_prep")


def tb_treatments(persons: DataFrame) -> DataFrame:
    """Return TB treatment starts with their outcomes."""
    return _extract_list_events(persons, "tb_treatments", "start_date")


def treatment_visits(visits: DataFrame) -> DataFrame:
    """Return ART visits with the TB status recoded to surveillance labels."""
    tb_status = recode(
        "art_visit.tb_status", TB_STATUS_WORDING, keep_others=True
    ).alias("tb_status")
    fields = [
        "art_visit.visit_type",
        tb_status,
        "art_visit.family_planning_status",
        "art_visit.lactating_status",
    ]
    return _extract_form_events(visits, "art_visit", *fields)


def tb_screenings(visits: DataFrame) -> DataFrame:
    """Return TB symptom screenings."""
    outcome = recode("tb_screening.presumptive", {1: TB_SUSPECTED, 0: TB_CLEAR})
    return _extract_form_events(visits, "tb_screening", outcome.alias("tb_screened"))


def laboratory_tests(investigations: DataFrame) -> DataFrame:
    """Return viral load, CD4 and recency results, deduplicated by `test` and event key.

    For same-day viral loads or CD4 counts, keep the highest investigation ID. For same-day recency tests, keep the
    alphabetically first result.
    """
    dedupe_keys = ["test", *EVENT]
    test_id_col = "person_investigation_id"
    tests = investigations.select(
        "test", *PERSON, F.col("test_date").alias("event_date"), test_id_col, "result"
    )
    vl_cd4_tests = keep_last(
        tests.where(F.col("test").isin(VIRAL_LOAD, CD4_COUNT)),
        dedupe_keys,
        [test_id_col],
    )
    recency_tests = keep_first(
        tests.where(F.col("test") == RECENCY),
        dedupe_keys,
        [*nulls_last("result"), test_id_col],
    )
    return union_by_name(
        [
            vl_cd4_tests.withColumns(
                {"sample_submitted": F.lit("TRUE"), "result_issued": F.lit("TRUE")}
            ),
            recency_tests,
        ]
    )
