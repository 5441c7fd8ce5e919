"""Patient demographics, laboratory requests and the latest activity per site."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import timestamp_ntz_literal
from carelake.functions.lists import array_max_by, array_min_by, nulls_last
from carelake.operators.dedupe import keep_last
from carelake.operators.joins import left_join_children, lookup_join
from carelake.sources.tables import ClinicTables
from carelake.surveillance.diagnoses import PERSON

_IDENTITY_COLUMNS = ("firstname", "lastname", "birthdate", "sex")
_DEMOGRAPHIC_COLUMNS = (
    "self_identified_gender",
    "marital",
    "education",
    "occupation",
    "street",
    "town",
)


def person_details(persons: DataFrame) -> DataFrame:
    """Return one row per registration, with the lowest ID number, first phone number and latest client profile."""
    enriched = persons.withColumns(
        {
            "identification": array_min_by(
                "identifications", lambda entry: nulls_last(entry["id_number"])
            ),
            "profile": array_max_by(
                "client_profiles", lambda entry: nulls_last(entry["profile_date"])
            ),
        }
    )
    phone = F.get("phones", 0).alias("phone")
    return enriched.select(
        "person_id",
        "site_id",
        *_IDENTITY_COLUMNS,
        *_DEMOGRAPHIC_COLUMNS,
        "identification.*",
        phone,
        "profile.*",
    )


def get_laboratory_requests(clinic: ClinicTables) -> DataFrame:
    """Left join laboratory requests to person details and treatment records, repeating a request for each record."""
    requests = clinic.investigations.where(F.col("request").isNotNull())
    requests = requests.select("person_investigation_id", *PERSON, "request", "result")
    requests_with_art = left_join_children(
        requests, clinic.art_records.select(*PERSON, "art_id", "art_number"), PERSON
    )
    return lookup_join(
        requests_with_art, clinic.persons.select(*PERSON, *_IDENTITY_COLUMNS), PERSON
    ).select(
        "person_investigation_id",
        "art_id",
        *PERSON,
        *_IDENTITY_COLUMNS,
        "request.laboratory_request_number",
        "request.request_reason",
        "request.laboratory",
        "request.date_sample_taken",
        "result",
        "request.result_date",
        "art_number",
    )


def last_activity(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Return the time and manually entered `facility_id` of each site's latest visit at or before `as_of`."""
    past_visits = visits.where(F.col("visit_time") <= timestamp_ntz_literal(as_of))
    projected = past_visits.select("site_id", "visit_time", "facility_id", "patient_id")
    latest_visits = keep_last(projected, ["site_id"], ["visit_time", "patient_id"])
    return latest_visits.select(
        "site_id", F.col("visit_time").alias("last_activity"), "facility_id"
    )
