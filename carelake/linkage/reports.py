"""Linkage reports: match key audits, linkage rates, and the results that linkage adds to clinic records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import normalize_key
from carelake.operators.joins import lookup_join
from carelake.operators.reshape import union_by_name
from carelake.surveillance.diagnoses import PERSON
from carelake.surveillance.events import VIRAL_LOAD

_TIER_NAMES = {1: "request", 2: "art_number", 3: "demographics"}


def audit_sample_ids(extract: DataFrame) -> DataFrame:
    """Return the duplicate sample ids, flagging whether their rows have the same client and the same result."""

    def has_single_value(column: str) -> Column:
        # Wrap the column in a struct so that min and max do not ignore nulls.
        return F.min(F.struct(column)) == F.max(F.struct(column))

    sample_id_stats = extract.groupBy("sample_id").agg(
        F.count("*").alias("lines"),
        F.min("line_no").alias("first_line"),
        has_single_value("client_patient_id").alias("same_client"),
        has_single_value("result").alias("same_result"),
    )
    return sample_id_stats.where(F.col("sample_id").isNotNull() & (F.col("lines") > 1))


def audit_art_numbers(art_records: DataFrame, extract: DataFrame) -> DataFrame:
    """Return record, person and site counts per site and normalized ART number, and whether it is in the extract."""
    site_stats = (
        art_records.groupBy("site_id", normalize_key("art_number").alias("art_key"))
        .agg(
            F.count("*").alias("records"), F.count_distinct("person_id").alias("people")
        )
        .withColumn("unambiguous", F.col("people") == 1)
    )
    extract_keys = extract.select(
        normalize_key("client_patient_id").alias("art_key"),
        F.lit(True).alias("sampled"),
    )
    global_stats = (
        union_by_name([site_stats.select("art_key", "people"), extract_keys])
        .groupBy("art_key")
        .agg(
            F.count("people").alias("sites"),
            (F.count("sampled") > 0).alias("in_extract"),
        )
    )
    return lookup_join(site_stats, global_stats, ["art_key"], "inner").select(
        *site_stats.columns, "sites", "in_extract"
    )


def compute_site_linkage_rates(links: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """For each site with diagnoses, count the diagnosed people and those linked by each tier, and compute the ratio."""
    positive_counts = diagnoses.groupBy("site_id").agg(F.count("*").alias("positives"))
    linked_people = (
        links.where(F.col("tier").isNotNull()).select(*PERSON, "tier").distinct()
    )
    linked_counts = linked_people.groupBy("site_id").agg(
        *(
            F.count_if(F.col("tier") == tier).alias(f"by_{name}")
            for tier, name in _TIER_NAMES.items()
        )
    )
    rates = {
        f"{name}_rate": F.col(f"by_{name}") / F.col("positives")
        for name in _TIER_NAMES.values()
    }
    return (
        positive_counts.join(linked_counts, "site_id", "left")
        .fillna(0)
        .withColumns(rates)
    )


def build_viral_load_histories(
    diagnoses: DataFrame, investigations: DataFrame, links: DataFrame
) -> DataFrame:
    """For each diagnosed person, count days with a clinic viral load and days added by linkage; get the latest result.

    When both sources have a result on the same day, the lab result takes precedence over the clinic's copy.
    """
    clinic_results = investigations.where(F.col("test") == VIRAL_LOAD).select(
        *PERSON, F.col("test_date").alias("day"), "result", "person_investigation_id"
    )
    lab_results = links.dropna(subset="tier").select(
        *PERSON, F.col("sample_date").alias("day"), "result", "line_no"
    )
    # Clinic events have a null `line_no`, which sorts first, so max prefers the lab result.
    ranked_result = F.when(
        F.col("result").isNotNull(),
        F.struct("day", "line_no", "person_investigation_id", "result"),
    )
    daily_results = (
        union_by_name([clinic_results, lab_results])
        .where(F.col("day").isNotNull())
        .groupBy(*PERSON, "day")
        .agg(
            F.bool_or(F.col("line_no").isNull()).alias("at_clinic"),
            F.max(ranked_result).alias("last"),
        )
    )
    histories = daily_results.groupBy(*PERSON).agg(
        F.count_if("at_clinic").alias("clinic_days"),
        F.count_if(~F.col("at_clinic")).alias("added_days"),
        F.max("last").alias("last"),
    )
    diagnosis_dates = diagnoses.select(
        *PERSON, F.col("event_date").cast("date").alias("diagnosed_on")
    )
    return (
        diagnosis_dates.join(histories, list(PERSON), "left")
        .fillna({"clinic_days": 0, "added_days": 0})
        .withColumns(
            {"last_date": F.col("last.day"), "last_result": F.col("last.result")}
        )
        .drop("last")
    )
