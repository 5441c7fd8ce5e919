"""Change data capture (CDC) for the HIV testing visits mart."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.marts.change_messages import APPLICABLE, MALFORMED, decode_changes
from carelake.marts.table import LoadReport
from carelake.marts.testing_visits import (
    VISIT_KEY,
    VISIT_VERSION_COLUMNS,
    enrich_visits,
    load_visit_snapshot,
    get_visit_table,
)
from carelake.operators.dedupe import keep_last
from carelake.operators.joins import broadcast_if_small
from carelake.operators.reshape import union_by_name
from carelake.runtime import working_folder
from carelake.sources import schemas
from carelake.sources.tables import LANDED, ClinicTables
from carelake.streaming.feed import FileFeed
from carelake.streaming.lookups import lookup_rows_by_keys

log = logging.getLogger(__name__)

_INVESTIGATION = ["site_id", "person_investigation_id"]
_PERSON = ["site_id", "person_id"]


def _filter_applicable_changes(messages_df: DataFrame) -> DataFrame:
    return messages_df.where(F.col("outcome") == APPLICABLE).withColumnRenamed(
        "seq", "last_seq"
    )


def _select_investigation_keys(changes_df: DataFrame) -> DataFrame:
    return changes_df.select(
        "site_id", F.col("laboratory_investigation_id").alias("person_investigation_id")
    )


def _lookup_from_tables(
    changes_df: DataFrame, clinic: ClinicTables
) -> tuple[DataFrame, DataFrame]:
    """Look up a batch's investigations and persons. Tables are scanned for the batch's sites but not shuffled."""
    clinic = clinic.reopened().at_sites(changes_df)
    investigations_df = clinic.investigations.select(
        *_INVESTIGATION, "person_id", "result"
    )
    matched_df = broadcast_if_small(
        investigations_df.join(
            _select_investigation_keys(changes_df).distinct(),
            _INVESTIGATION,
            "left_semi",
        )
    )
    return matched_df, clinic.persons.join(
        matched_df.select(*_PERSON).distinct(), _PERSON, "left_semi"
    )


def _lookup_from_state(
    changes_df: DataFrame, clinic_streams: ClinicTables
) -> dict[str, DataFrame]:
    """Return streams of each batch's investigations and persons, looked up in the join state."""
    investigations_df = clinic_streams.investigations.select(
        *_INVESTIGATION, "person_id", "result", LANDED
    )
    matched_df = lookup_rows_by_keys(
        investigations_df, _select_investigation_keys(changes_df)
    )
    persons_df = clinic_streams.persons.select(*_PERSON, "birthdate", "sex", LANDED)
    return {
        "investigations": matched_df,
        "persons": lookup_rows_by_keys(persons_df, matched_df.select(*_PERSON)),
    }


def _union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(F.struct("*").alias(name), F.lit(name).alias("part"))
        for name, df in streams.items()
    )


def _part(batch_df: DataFrame, stream_name: str) -> DataFrame:
    return batch_df.where(F.col("part") == stream_name).select(f"{stream_name}.*")


def stream_testing_changes(
    spark: SparkSession,
    feed: FileFeed,
    clinic: ClinicTables,
    target_path: str,
    clinic_streams: ClinicTables | None = None,
) -> LoadReport:
    """Load the testing register snapshot if the mart at `target_path` does not exist, then apply CDC messages.

    Changed rows are enriched with result, person and age using the same joins as the snapshot. Messages for other
    tables are ignored. Malformed messages are skipped and counted in `set_aside`.

    `clinic_streams` provides the clinic tables as streams. Each file is then read once into streaming state, and a
    batch looks up only its own keys; for duplicate IDs, the latest row to arrive is used. If omitted, the tables in
    `clinic` are scanned for every batch instead. A checkpoint cannot be reused across the two modes.
    """
    table = get_visit_table(spark, target_path)
    if not table.exists():
        load_visit_snapshot(clinic, target_path)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> LoadReport:
        with working_folder(spark, "change-batch") as staging_dir:
            # Compute the batch once and read it back outside the streaming query, where joins can split hot keys.
            batch_df.write.parquet(staging_dir, partitionBy="part")
            batch_df = spark.read.schema(batch_df.schema).parquet(staging_dir)
            outcome_counts = dict(
                _part(batch_df, "messages").groupBy("outcome").count().collect()
            )
            log.info("Change messages in this batch: %s", outcome_counts)
            changes_df = _filter_applicable_changes(_part(batch_df, "messages"))
            if clinic_streams:
                investigations_df = keep_last(
                    _part(batch_df, "investigations"), _INVESTIGATION, [LANDED]
                )
                persons_df = keep_last(_part(batch_df, "persons"), _PERSON, [LANDED])
            else:
                investigations_df, persons_df = _lookup_from_tables(changes_df, clinic)
            latest_changes_df = keep_last(
                changes_df, VISIT_KEY, ["last_seq", "test_time", "hts_id"]
            )
            upsert_report = table.upsert(
                enrich_visits(latest_changes_df, investigations_df, persons_df),
                VISIT_VERSION_COLUMNS,
            )
        return upsert_report + LoadReport(set_aside=outcome_counts.get(MALFORMED, 0))

    messages_df = decode_changes(
        feed.read(spark, schemas.CHANGE_FEED), "hts", schemas.HTS_CHANGE, "hts_number"
    )
    lookup_streams = (
        _lookup_from_state(_filter_applicable_changes(messages_df), clinic_streams)
        if clinic_streams
        else {}
    )
    return feed.consume(
        _union_streams({"messages": messages_df, **lookup_streams}), upsert_batch
    )
