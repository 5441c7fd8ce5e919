"""CLI commands to validate, load, stream and export marts. A source is a Parquet path, or a catalog table or view."""

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from typing import Literal

from pyspark.sql import SparkSession

from carelake.defaults import GO_LIVE_DATE, PILOT_FACILITY, PILOT_START
from carelake.marts import laboratory, programmes
from carelake.marts.change_messages import publish_changes
from carelake.marts.delivery import deliver_mart
from carelake.marts.laboratory import VIRAL_LOAD_TEST_CODE
from carelake.marts.loading import BEGINNING, Mart, load_mart
from carelake.marts.quarantine import quarantine_orders
from carelake.marts.refresh import refresh_marts, build_warehouse_marts
from carelake.marts.testing_visits import load_visit_snapshot
from carelake.monitoring.orders import OrderScope
from carelake.sources import schemas
from carelake.sources.jdbc import Database
from carelake.sources.tables import ClinicTables, read_source
from carelake.streaming.daily_counts import stream_daily_counts
from carelake.streaming.feed import FileFeed
from carelake.streaming.marts import stream_mart, stream_programme_marts
from carelake.streaming.testing_changes import stream_testing_changes

Programme = Literal["hts", "malaria", "sti", "viral_load", "neonatal", "anc"]

_PROGRAMME_MART_BUILDERS = {
    "hts": programmes.hiv_testing,
    "malaria": programmes.malaria,
    "sti": programmes.sti,
    "viral_load": programmes.viral_load,
    "neonatal": programmes.neonatal,
    "anc": programmes.antenatal_history,
}


def _load(spark: SparkSession, mart: Mart, source: str, target: str) -> None:
    report = load_mart(mart, read_source(spark, source), target)
    print(f"{report}; the mart has {mart.table(spark, target).count()} rows")


def validate_orders(spark: SparkSession, source: str, output: str) -> None:
    """Validate laboratory orders and split them into accepted and rejected rows."""
    print(quarantine_orders(read_source(spark, source), output))


def load_lab_statistics(
    spark: SparkSession,
    source: str,
    target: str,
    test_code: str = VIRAL_LOAD_TEST_CODE,
    start: datetime = BEGINNING,
) -> None:
    """Refresh the mart that holds the latest version of each order for a test code."""
    _load(spark, laboratory.lab_statistics(test_code, start), source, target)


def load_facility_orders(
    spark: SparkSession,
    source: str,
    target: str,
    facility: str,
    start: datetime = BEGINNING,
) -> None:
    """Refresh the orders mart for a single facility."""
    _load(spark, laboratory.facility_orders(facility, start), source, target)


def load_order_history(
    spark: SparkSession, source: str, target: str, start: datetime = BEGINNING
) -> None:
    """Refresh the order history mart, which holds every version of each order."""
    _load(spark, laboratory.order_history(start), source, target)


def load_programme(
    spark: SparkSession,
    programme: Programme,
    source: str,
    target: str,
    start: datetime = BEGINNING,
) -> None:
    """Refresh a programme's mart from the report feed."""
    _load(spark, _PROGRAMME_MART_BUILDERS[programme](start), source, target)


def refresh_warehouse_marts(
    spark: SparkSession,
    sources: Sequence[str],
    target: str,
    go_live: datetime = GO_LIVE_DATE,
    facility: str = PILOT_FACILITY,
    facility_start: datetime = PILOT_START,
) -> None:
    """Refresh multiple marts from catalog tables, each given as mart=table, such as sti_mart=warehouse.sti.

    If a mart fails to load, the remaining marts are still refreshed and the command then exits with an error.
    """
    sources_by_mart = dict(source.split("=", 1) for source in sources)
    report_df = refresh_marts(
        spark,
        build_warehouse_marts(go_live, facility, facility_start),
        sources_by_mart,
        target,
    )
    report_df.show(truncate=60)
    if failed_marts := [row["mart"] for row in report_df.collect() if row["error"]]:
        raise SystemExit(f"Not loaded: {', '.join(failed_marts)}")


def load_testing_visits(spark: SparkSession, clinic: str, target: str) -> None:
    """Load a snapshot of the HIV testing register from a directory of clinic tables."""
    print(load_visit_snapshot(ClinicTables.in_folder(spark, clinic), target))


def publish_testing_changes(
    spark: SparkSession, source: str, landing: str, seq: int
) -> None:
    """Append testing register rows to a change feed, with SEQ as the commit sequence number."""
    publish_changes(read_source(spark, source), "hts", "hts_id", landing, seq)


def deliver_programme(
    spark: SparkSession,
    programme: Programme,
    source: str,
    url: str,
    table: str,
    properties_file: str | None = None,
    after: datetime | None = None,
) -> None:
    """Upsert a programme's mart into a database table by key.

    The properties file is a JSON object of connection properties, which keeps the password off the command line.
    """
    properties = (
        json.loads(Path(properties_file).read_text()) if properties_file else {}
    )
    database = Database(spark, url, properties)
    row_count = deliver_mart(
        _PROGRAMME_MART_BUILDERS[programme](),
        read_source(spark, source),
        database,
        table,
        after=after,
    )
    print(f"Delivered {row_count} rows")


def stream_orders(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    target: str,
    keep: Literal["latest", "history"] = "latest",
    poll_seconds: float | None = None,
) -> None:
    """Merge incoming laboratory orders into a mart. Without --poll-seconds, stop when caught up."""
    mart = (
        laboratory.current_orders() if keep == "latest" else laboratory.order_history()
    )
    print(
        stream_mart(
            spark,
            FileFeed(landing, checkpoint, poll_seconds=poll_seconds),
            schemas.LAB_ORDERS,
            mart,
            target,
        )
    )


def stream_programmes(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    target: str,
    neonatal_start: datetime = BEGINNING,
    poll_seconds: float | None = None,
) -> None:
    """Merge incoming reports into the five programme marts. Without --poll-seconds, stop when caught up."""
    feed = FileFeed(landing, checkpoint, poll_seconds=poll_seconds)
    print(
        stream_programme_marts(
            spark, feed, programmes.keyed_marts(neonatal_start), target
        )
    )


def stream_testing_visits(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    target: str,
    clinic: str,
    poll_seconds: float | None = None,
) -> None:
    """Apply CDC messages to the testing visits mart. Without --poll-seconds, stop when caught up."""
    feed = FileFeed(landing, checkpoint, poll_seconds=poll_seconds)
    clinic_tables = ClinicTables.in_folder(spark, clinic)
    incoming_tables = ClinicTables.arriving_in(spark, clinic)
    print(stream_testing_changes(spark, feed, clinic_tables, target, incoming_tables))


def stream_order_counts(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    target: str,
    lab: str = OrderScope.lab,
    test_type: str = OrderScope.test_type,
    poll_seconds: float | None = None,
) -> None:
    """Incrementally update daily order counts per facility. Without --poll-seconds, stop when caught up."""
    feed = FileFeed(landing, checkpoint, poll_seconds=poll_seconds)
    print(stream_daily_counts(spark, feed, OrderScope(lab, test_type), target))


COMMANDS = (
    validate_orders,
    load_lab_statistics,
    load_facility_orders,
    load_order_history,
    load_programme,
    refresh_warehouse_marts,
    load_testing_visits,
    publish_testing_changes,
    deliver_programme,
    stream_orders,
    stream_programmes,
    stream_testing_visits,
    stream_order_counts,
)
