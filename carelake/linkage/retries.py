"""Retry linkage for an earlier run's unmatched samples after more sites have submitted their databases."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import repair_date
from carelake.linkage.cascade import LINKED, RETRIES, UNMATCHED, run_linkage
from carelake.operators.reshape import union_by_name
from carelake.sources.filesystem import Folder
from carelake.sources.tables import ClinicTables, read_table, table_path

log = logging.getLogger(__name__)

_EVENTS_SCHEMA = """
    site_id string, person_id string, event_date date, dispatch_date string, result string, sample_submitted string,
    result_issued string, line_no bigint, tier int
"""


@dataclass(frozen=True)
class RetryReport:
    """The number of unmatched samples before and after a retry."""

    unmatched_before: int
    unmatched_after: int


class LinkageStore:
    """The output folder of `run_linkage`, including any subsequent retries.

    Each retry writes its new links and remaining unmatched samples to its own folder, and is committed by creating a
    numbered file that points to that folder. Appending the links and replacing the unmatched samples is therefore
    atomic: an interrupted retry neither loses a sample nor links one twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._retries = Folder(spark, f"{folder}/{RETRIES}")

    def links(self) -> DataFrame:
        """Return the linked samples of all runs as care events, with the 1-based `link_run` that linked each."""
        events_by_run = (
            self._spark.read.schema(_EVENTS_SCHEMA).parquet(
                table_path(run_path, LINKED)
            )
            for run_path in self._runs()
        )
        return union_by_name(
            events.withColumn("link_run", F.lit(run_number))
            for run_number, events in enumerate(events_by_run, 1)
        )

    def unmatched(self) -> DataFrame:
        """Return the samples that no run has linked, in the extract schema."""
        return read_table(self._spark, self._runs()[-1], UNMATCHED)

    def samples(self, current_year: int) -> DataFrame:
        """Return one row per sample, with its run, tier, site and person if it was linked."""
        linked_samples = self.links().withColumnRenamed("event_date", "sample_date")
        date_columns = {
            "sample_date": repair_date("date_sampled", current_year),
            "dispatch_date": F.col("date_of_dispatch"),
        }
        all_samples = union_by_name(
            [linked_samples, self.unmatched().withColumns(date_columns)]
        )
        link_columns = ["link_run", "tier", "site_id", "person_id"]
        return all_samples.select(
            "line_no", *link_columns, "sample_date", "dispatch_date", "result"
        )

    def retry(self, clinic: ClinicTables, current_year: int) -> RetryReport:
        """Link the unmatched samples against `clinic`, preserving existing links. Discard a retry that adds none."""
        unmatched_samples = self.unmatched()
        run_number = len(self._runs()) + 1
        with self._retries.draft_folder("attempt") as attempt:
            unmatched_counts = run_linkage(
                unmatched_samples, clinic, current_year, attempt.path
            ).left_after_tier
            report = RetryReport(
                unmatched_samples.count(), min(unmatched_counts.values())
            )
            attempt.keep = report.unmatched_after < report.unmatched_before
        if attempt.keep:
            self._retries.create_file(f"{run_number:06d}.run", attempt.name)
        log.info("Retried the samples of %s: %s", self._folder, report)
        return report

    def _runs(self) -> list[str]:
        committed_folders = (
            self._retries.read_file(name)
            for name in self._retries.names()
            if name.endswith(".run")
        )
        return [
            self._folder,
            *(f"{self._retries.path}/{name}" for name in committed_folders),
        ]
