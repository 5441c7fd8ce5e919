"""Resumable case-surveillance extraction of every output table for every site, checkpointed in a status ledger.

Sites are processed in batches called waves; by default a single wave covers all sites. A wave writes each table to
`<output>/<table>.parquet/wave=<n>` and only then records its sites in the ledger. An incomplete wave's number is
reused, so a retry overwrites any partial output.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import timestamp_ntz_literal
from carelake.linkage.cascade import (
    LINKED,
    UNMATCHED,
    to_extract_schema,
    link_extract,
    to_viral_load_events,
)
from carelake.linkage.reports import compute_site_linkage_rates
from carelake.marts.table import MartTable
from carelake.operators.joins import broadcast_if_small
from carelake.operators.reshape import union_by_name
from carelake.runtime import materialize, run_concurrently
from carelake.sources.registry import LOCATION_COLUMNS, add_facility_location
from carelake.sources.tables import ClinicTables, read_table, table_path, write_table
from carelake.surveillance import diagnoses, events, families, people

log = logging.getLogger(__name__)

COMPLETED = "completed"
CORRUPT = "corrupt"
EMPTY = "empty"
NO_POSITIVES = "no positives"
FAILED = "failed"

# Maps each row-count column in the ledger to the output table it counts.
_COUNTED_TABLES = {"people": "demographics", "positives": "positive_profile"}


@dataclass(frozen=True)
class SurveillanceInputs:
    """Extraction inputs: the clinic tables, laboratory extract, facility registry and backup submission log."""

    clinic: ClinicTables
    lab_extract: DataFrame
    facilities: DataFrame
    submissions: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "SurveillanceInputs":
        other_tables = (
            read_table(spark, data_dir, name)
            for name in ("lab_results", "facilities", "backup_submissions")
        )
        return cls(ClinicTables.in_folder(spark, data_dir), *other_tables)


class SurveillanceRun:
    """A resumable extraction of `inputs` into the `output` directory, with `as_of` as the reference time."""

    def __init__(self, inputs: SurveillanceInputs, output: str, as_of: datetime):
        self._spark = inputs.facilities.sparkSession
        self._inputs = inputs
        self._output = output
        self._as_of = as_of
        self._ledger = MartTable(
            self._spark, f"{output}/ledger", ["site_id"], load_time_column="logged_at"
        )

    def run(self, sites_per_wave: int | None = None) -> DataFrame:
        """Extract every site that is missing from the ledger or marked as failed, and return the ledger."""
        while self.run_wave(sites_per_wave) == sites_per_wave:
            log.info("Extracted a wave of %d sites", sites_per_wave)
        return self.ledger()

    def run_wave(self, max_sites: int | None = None) -> int:
        """Extract the next batch of pending sites and return its size. On error, mark them as failed and re-raise."""
        if max_sites is not None and max_sites < 1:
            raise ValueError("A wave must take at least one site")
        pending_df, wave = self._sites, 1
        if self._ledger.exists():
            processed_df = self.ledger().where(F.col("status") != FAILED)
            pending_df = pending_df.join(processed_df, "site_id", "left_anti")
            wave += processed_df.select(F.max("wave")).first()[0] or 0
        if max_sites is not None:
            pending_df = pending_df.orderBy("site_id").limit(max_sites)
        sites_df = broadcast_if_small(pending_df)
        num_sites = sites_df.count()
        if num_sites or not self._ledger.exists():
            try:
                written_tables = self._write_outputs(sites_df, wave)
            except Exception:
                self._log(sites_df.withColumn("status", F.lit(FAILED)), wave, {})
                raise
            self._log(sites_df, wave, written_tables)
        return num_sites

    def ledger(self) -> DataFrame:
        """Return one row per attempted site with its status, last activity, row counts and location."""
        return self._ledger.read()

    def read_output(self, name: str) -> DataFrame:
        """Read an output table, keeping only rows from committed waves."""
        df = read_table(self._spark, self._output, name)
        if name == UNMATCHED:
            return df
        committed_waves_df = (
            self.ledger().where(F.col("status") != FAILED).select("wave").distinct()
        )
        return df.join(committed_waves_df, "wave", "left_semi").drop("wave")

    @cached_property
    def _profiles(self) -> DataFrame:
        return materialize(diagnoses.build_diagnosis_profiles(self._inputs.clinic))

    @cached_property
    def _links(self) -> DataFrame:
        """Laboratory samples linked against all sites, so that results don't depend on how sites are batched."""
        return materialize(
            link_extract(
                self._inputs.lab_extract, self._inputs.clinic, self._as_of.year
            )
        )

    @cached_property
    def _sites(self) -> DataFrame:
        """All sites found in the inputs, each with the status to record in the ledger."""
        clinic = self._inputs.clinic
        past_visit_time = F.when(
            F.col("visit_time") <= timestamp_ntz_literal(self._as_of),
            F.col("visit_time"),
        )
        site_records_df = union_by_name(
            [
                clinic.persons.select("site_id"),
                clinic.visits.select("site_id", past_visit_time.alias("visit_time")),
                self._inputs.submissions.select(
                    "site_id", F.coalesce("size_bytes", F.lit(0)).alias("dump_size")
                ),
                self._profiles.select("site_id", F.col("person_id").alias("positive")),
            ]
        )
        status = (
            F.when(F.max("dump_size") <= 0, CORRUPT)
            .when(F.count("visit_time") == 0, EMPTY)
            .when(F.count("positive") == 0, NO_POSITIVES)
            .otherwise(COMPLETED)
        )
        # Exclude sites that appear only in diagnoses, with no persons, visits or backup submissions.
        is_known_site = F.count("*") > F.count("positive")
        sites_df = site_records_df.groupBy("site_id").agg(
            status.alias("status"),
            F.max("visit_time").alias("last_activity"),
            is_known_site.alias("known"),
        )
        sites_df = sites_df.where(F.col("site_id").isNotNull() & F.col("known")).drop(
            "known"
        )
        return broadcast_if_small(
            add_facility_location(sites_df, self._inputs.facilities)
        )

    def _clinic_outputs(
        self, sites_df: DataFrame
    ) -> dict[str, Callable[[], DataFrame]]:
        """Return a builder per clinic output. Foreign keys never cross sites, so only these sites' rows are needed."""
        clinic = self._inputs.clinic.at_sites(sites_df)
        return {
            "infant_to_mother": lambda: families.infants_with_mothers(clinic),
            "mother_to_infant": lambda: families.link_mothers_to_infants(clinic),
            "negative_tests": lambda: diagnoses.negative_results(clinic),
            "lab_requests": lambda: people.get_laboratory_requests(clinic),
            "positive_profile": lambda: self._profiles,
            "demographics": lambda: people.person_details(clinic.persons),
            "art_enrolments": lambda: events.enrolments(clinic.art_records),
            "art_visit_events": lambda: events.treatment_visits(clinic.visits),
            "art_status_events": lambda: events.regimen_changes(clinic.art_records),
            "who_stage_events": lambda: events.clinical_stages(clinic.art_records),
            "transfer_events": lambda: events.transfers(clinic.art_records),
            "lab_test_events": lambda: events.laboratory_tests(clinic.investigations),
            "notification_events": lambda: events.notifications(clinic.persons),
            "tb_treatment_events": lambda: events.tb_treatments(clinic.persons),
            "tb_screening_events": lambda: events.tb_screenings(clinic.visits),
        }

    def _write_outputs(self, sites_df: DataFrame, wave: int) -> dict[str, DataFrame]:
        """Write every output table for the completed sites in `sites_df`, and return the clinic tables as stored."""
        is_completed = F.col("status") == COMPLETED
        locations_df = sites_df.where(is_completed).select("site_id", *LOCATION_COLUMNS)

        def write_partition(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            df = build()
            output_df = df.join(locations_df, "site_id").select(
                *df.columns, *LOCATION_COLUMNS
            )
            path = f"{table_path(self._output, name)}/wave={wave}"
            output_df.write.parquet(path, mode="overwrite")
            return self._spark.read.schema(output_df.schema).parquet(path)

        def write_linkage() -> DataFrame:
            write_partition(LINKED, lambda: to_viral_load_events(self._links))
            write_partition(
                "linkage_stats",
                lambda: compute_site_linkage_rates(self._links, self._profiles),
            )
            # Samples linked to a site that is not extracted go to the unmatched table, so that none are dropped.
            unmatched_df = self._links.join(
                self._sites.where(is_completed), "site_id", "left_anti"
            )
            return write_table(to_extract_schema(unmatched_df), self._output, UNMATCHED)

        writers = {
            name: partial(write_partition, name, build)
            for name, build in self._clinic_outputs(locations_df).items()
        }
        return run_concurrently(self._spark, {UNMATCHED: write_linkage, **writers})

    def _log(
        self, sites_df: DataFrame, wave: int, written_tables: dict[str, DataFrame]
    ) -> None:
        entries_df = sites_df
        for column, table_name in _COUNTED_TABLES.items():
            counts_df = (
                written_tables.get(table_name, sites_df.limit(0))
                .groupBy("site_id")
                .agg(F.count("*").alias(column))
            )
            entries_df = entries_df.join(counts_df, "site_id", "left").fillna(
                {column: 0}
            )
        entries_df = entries_df.select(
            "site_id", "status", "last_activity", *_COUNTED_TABLES, *LOCATION_COLUMNS
        )
        self._ledger.overwrite(entries_df.withColumn("wave", F.lit(wave)), ["wave"])
