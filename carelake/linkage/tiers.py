"""The three tiers for matching samples to people, from highest to lowest confidence.

A key matches only if it identifies exactly one person at a site. The clinic side is reduced to these keys before any
join, so a placeholder value shared by thousands of records collapses to one row and cannot cause join fan-out.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import clean_name, normalize_key
from carelake.functions.columns import ColumnOrName
from carelake.functions.dates import repair_date
from carelake.operators.dedupe import keep_unambiguous_keys
from carelake.operators.joins import lookup_join
from carelake.sources.tables import ClinicTables
from carelake.surveillance.diagnoses import PERSON


@dataclass(frozen=True)
class Tier:
    """A matching rule that links samples to people."""

    sample_key: Column
    """The join key, computed from a row of the raw extract. Null never matches."""
    holders: DataFrame
    """Lookup table that maps each `match_key` and `site_id` to a single `person_id`."""
    any_site: bool
    """Whether to also match at sites other than the sample's own facility."""


def _get_unambiguous_keys(
    records: DataFrame, key: Column, id_column: str = "person_id"
) -> DataFrame:
    """Return the keys that map to a single `id_column` value within their site.

    Null keys are replaced with '', which never matches a sample. Otherwise Spark would push the join's null check
    down to the scan and evaluate the key-cleaning expression twice.
    """
    keyed_records = records.select(
        F.coalesce(key, F.lit("")).alias("match_key"),
        *dict.fromkeys([*PERSON, id_column])
    )
    return keep_unambiguous_keys(keyed_records, ["match_key", "site_id"], id_column)


def request_tier(clinic: ClinicTables) -> Tier:
    """Build the tier that matches on a request number that is unique in the request list of the sample's facility.

    That list repeats a request for each of the person's ART records, so people enrolled more than once are excluded.
    """
    request_number = F.col("request.laboratory_request_number")
    requests = clinic.investigations.where(request_number.isNotNull())
    unique_requests = _get_unambiguous_keys(
        requests, normalize_key(request_number), "person_investigation_id"
    )
    duplicate_enrollments = (
        clinic.art_records.groupBy(*PERSON).count().where(F.col("count") > 1)
    )
    candidates = lookup_join(
        unique_requests.where(F.col("person_id").isNotNull()),
        duplicate_enrollments,
        PERSON,
        "left_anti",
    )
    return Tier(normalize_key("client_sample_id"), candidates, any_site=False)


def art_number_tier(clinic: ClinicTables) -> Tier:
    """Build the tier that matches on an unambiguous ART number at any site, since people keep it when they transfer."""
    candidates = _get_unambiguous_keys(clinic.art_records, normalize_key("art_number"))
    return Tier(normalize_key("client_patient_id"), candidates, any_site=True)


def demographics_tier(clinic: ClinicTables, current_year: int) -> Tier:
    """Build the tier that matches on identically cleaned first name, last name, birth date and sex at any site."""

    def build_demographic_key(
        first_name: str, last_name: str, birthdate: ColumnOrName
    ) -> Column:
        # Only the last field can contain the separator, so concatenation cannot cause key collisions.
        separator = F.lit(" ")
        repaired_birthdate = repair_date(birthdate, current_year).cast("string")
        return F.concat(
            clean_name(first_name),
            separator,
            clean_name(last_name),
            separator,
            repaired_birthdate,
            separator,
            F.lower("sex"),
        )

    candidates = _get_unambiguous_keys(
        clinic.persons,
        build_demographic_key(
            "firstname", "lastname", F.col("birthdate").cast("string")
        ),
    )
    return Tier(
        build_demographic_key("first_name", "third_surname", "dob"),
        candidates,
        any_site=True,
    )


def build_standard_tiers(clinic: ClinicTables, current_year: int) -> list[Tier]:
    """Build tiers 1 to 3: request number, ART number and demographics."""
    return [
        request_tier(clinic),
        art_number_tier(clinic),
        demographics_tier(clinic, current_year),
    ]
