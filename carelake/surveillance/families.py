"""Link mothers and infants in both directions to track mother-to-child HIV transmission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import equals_ignoring_case, recode
from carelake.functions.lists import array_find_first
from carelake.operators.dedupe import keep_first
from carelake.operators.joins import left_join_children, lookup_join
from carelake.sources.tables import ClinicTables
from carelake.surveillance.diagnoses import PERSON, join_testing_register

HIV_TESTS = ("HIV", "HIV DNA PCR")
MAX_INFANT_AGE_DAYS = 730

_MOTHER_KEY = ("site_id", "mother_id")
_BABY_KEY = ("site_id", "baby_id")
_DELIVERY_STATUS = {"live_birth": "Alive", "still_birth": "Still Birth"}


def _filter_hiv_tests(clinic: ClinicTables) -> DataFrame:
    return clinic.investigations.where(equals_ignoring_case("test", *HIV_TESTS))


def _filter_positive_hiv_tests(clinic: ClinicTables) -> DataFrame:
    return _filter_hiv_tests(clinic).where(equals_ignoring_case("result", "positive"))


def _is_child(relationship: Column) -> Column:
    return equals_ignoring_case(relationship["relation"], "CHILD")


def _find_positive_infants(clinic: ClinicTables) -> DataFrame:
    """Return people aged at most `MAX_INFANT_AGE_DAYS` at their earliest dated positive HIV test."""
    first_positive = (
        _filter_positive_hiv_tests(clinic)
        .groupBy(*PERSON)
        .agg(F.min("test_date").alias("baby_test_date"))
    )
    infants = first_positive.join(clinic.persons, list(PERSON))
    infants = infants.where(
        F.datediff("baby_test_date", "birthdate") <= MAX_INFANT_AGE_DAYS
    )
    return infants.select(
        "site_id", F.col("person_id").alias("baby_id"), "baby_test_date"
    )


def _find_recorded_parents(persons: DataFrame) -> DataFrame:
    """Return each child's lowest parent `person_id` per link type: live birth and child relationship."""

    def build_links(child_ids: Column, by_birth: bool) -> Column:
        return F.transform(
            child_ids,
            lambda child_id: F.struct(
                child_id.alias("baby_id"), F.lit(by_birth).alias("by_birth")
            ),
        )

    birth_links = build_links(F.col("live_births.baby_id"), True)
    relation_links = build_links(
        F.filter("relationships", _is_child)["member_id"], False
    )
    parent_links = persons.select(
        *PERSON,
        F.inline(F.flatten(F.array_compact(F.array(birth_links, relation_links)))),
    )
    return parent_links.groupBy(*_BABY_KEY).agg(
        F.min(F.when(F.col("by_birth"), F.col("person_id"))).alias("birth"),
        F.min(F.when(~F.col("by_birth"), F.col("person_id"))).alias("relation"),
    )


def infants_with_mothers(clinic: ClinicTables) -> DataFrame:
    """Return HIV-positive infants joined to every combination of their mother's HIV tests and treatment records.

    The `route` column holds the link type. Every infant appears under 'birth', even if no mother is matched, and
    again under 'relation' if someone lists them as a child.
    """
    infants = _find_positive_infants(clinic).join(
        _find_recorded_parents(clinic.persons), list(_BABY_KEY), "left"
    )
    links = infants.unpivot(
        [*_BABY_KEY, "baby_test_date"], ["birth", "relation"], "route", "mother_id"
    )
    links = links.where((F.col("route") == "birth") | F.col("mother_id").isNotNull())
    mother_key_cols = ["site_id", F.col("person_id").alias("mother_id")]
    tests = _filter_hiv_tests(clinic).select(
        *mother_key_cols,
        F.col("person_investigation_id").alias("mother_test_id"),
        F.col("test_date").alias("mother_test_date"),
        F.col("result").alias("mother_result"),
    )
    art_records = clinic.art_records.select(
        *mother_key_cols,
        F.col("art_id").alias("mother_art_id"),
        F.col("date_of_hiv_test").alias("art_test_date"),
    )
    return left_join_children(
        left_join_children(links, art_records, _MOTHER_KEY), tests, _MOTHER_KEY
    ).select(
        "route",
        "baby_id",
        "mother_test_id",
        "mother_art_id",
        "site_id",
        "baby_test_date",
        "mother_id",
        "mother_test_date",
        "mother_result",
        "art_test_date",
    )


def _find_positive_mothers(clinic: ClinicTables) -> DataFrame:
    """Return person records joined to their first positive HIV test taken while pregnant or breastfeeding."""
    maternal_tests = clinic.hts_tests.where(
        (F.col("pregnant") == 1) | (F.col("lactating") == 1)
    )
    tests = join_testing_register(maternal_tests, _filter_positive_hiv_tests(clinic))
    tests = tests.select(
        *PERSON, F.col("test_time").alias("mother_test_time"), "test_date", "hts_id"
    )
    return keep_first(tests, PERSON, ["test_date", "hts_id"]).join(
        clinic.persons, list(PERSON)
    )


def _first_child_by_link_type() -> Column:
    """Build an array of structs for a person's first live birth, stillbirth and child relationship.

    Both birth structs are always included, with null fields if unrecorded. The relationship is omitted if absent.
    """
    live_birth = F.get("live_births", 0)
    still_birth = F.get("still_births", 0)
    child_relation = array_find_first("relationships", _is_child)

    def build_link(link_type: str, **field_values: Column) -> Column:
        fields = (
            "child_id",
            "recorded_sex",
            "recorded_date",
            "delivery_mode",
            "weight",
        )
        return F.struct(
            F.lit(link_type).alias("route"),
            *(field_values.get(field, F.lit(None)).alias(field) for field in fields),
        )

    return F.array_compact(
        F.array(
            build_link(
                "live_birth",
                child_id=live_birth["baby_id"],
                delivery_mode=live_birth["delivery_mode"],
                weight=live_birth["weight"],
            ),
            build_link(
                "still_birth",
                recorded_sex=still_birth["sex"],
                recorded_date=still_birth["birth_time"].cast("date"),
                delivery_mode=still_birth["delivery_mode"],
                weight=still_birth["weight"],
            ),
            F.when(
                child_relation.isNotNull(),
                build_link("relation", child_id=child_relation["member_id"]),
            ),
        )
    )


def link_mothers_to_infants(clinic: ClinicTables) -> DataFrame:
    """Return one row per HIV-positive mother and link type: 'live_birth', 'still_birth' and, if recorded, 'relation'."""
    links = _find_positive_mothers(clinic).select(
        "site_id",
        F.col("person_id").alias("mother_id"),
        "mother_test_time",
        F.inline(_first_child_by_link_type()),
    )
    children = clinic.persons.select(
        "site_id",
        F.col("person_id").alias("child_id"),
        F.col("person_id").alias("baby_id"),
        "sex",
        "birthdate",
    )
    tests = _filter_hiv_tests(clinic).select(
        "site_id",
        F.col("person_id").alias("baby_id"),
        "result",
        "test_date",
        "person_investigation_id",
    )
    first_tests = keep_first(tests, _BABY_KEY, ["test_date", "person_investigation_id"])
    pairs = lookup_join(
        lookup_join(links, children, ["site_id", "child_id"]), first_tests, _BABY_KEY
    )

    is_relation_link = F.col("route") == "relation"
    baby_sex = F.coalesce("sex", "recorded_sex")
    delivery_status = F.when(baby_sex.isNull(), "").otherwise(
        recode("route", _DELIVERY_STATUS)
    )
    return pairs.select(
        "mother_id",
        "route",
        "site_id",
        "mother_test_time",
        "baby_id",
        baby_sex.alias("baby_sex"),
        F.coalesce("birthdate", "recorded_date").alias("baby_birthdate"),
        F.when(~is_relation_link, delivery_status).alias("delivery_status"),
        "delivery_mode",
        "weight",
        F.when(is_relation_link, F.col("result")).alias("baby_result"),
    )
