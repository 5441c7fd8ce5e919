"""Predefined mart queries over a data directory. Each loads into a new scratch directory and returns the output."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.defaults import GO_LIVE_DATE, PILOT_FACILITY, PILOT_START
from carelake.marts import laboratory
from carelake.marts.change_messages import publish_changes
from carelake.marts.load_planning import (
    audit_daily_loads,
    estimate_monthly_volumes,
    paginate,
    summarize_pending_load,
)
from carelake.marts.quarantine import REJECTED, quarantine_orders
from carelake.marts.refresh import (
    PROGRAMME_BY_MART,
    refresh_marts,
    build_warehouse_marts,
)
from carelake.marts.testing_visits import load_visit_snapshot, get_visit_table
from carelake.runtime import new_scratch_path
from carelake.sources.filesystem import Folder
from carelake.sources.tables import ClinicTables, read_table, table_path

log = logging.getLogger(__name__)


def _read_viral_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_orders").where(
        F.col("test_code") == laboratory.VIRAL_LOAD_TEST_CODE
    )


@contextmanager
def _temporary_catalog_tables(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Register the tables `<prefix>_orders` and `<prefix>_reports`, plus a `<prefix>_<programme>` view per programme.

    Yields the prefix. The tables and views are dropped on exit; the tables are external, so no files are deleted.
    """
    prefix = f"warehouse_{uuid.uuid4().hex}"
    with ExitStack() as cleanup:
        for name, table in (("orders", "lab_orders"), ("reports", "programme_reports")):
            location = Folder(spark, table_path(data_dir, table)).address()
            spark.catalog.createTable(f"{prefix}_{name}", location, "parquet")
            cleanup.callback(spark.sql, f"DROP TABLE {prefix}_{name}")
        for programme in PROGRAMME_BY_MART.values():
            view = f"{prefix}_{programme}"
            spark.sql(
                f"CREATE VIEW {view} AS SELECT * FROM {prefix}_reports WHERE programme = '{programme}'"
            )
            cleanup.callback(spark.sql, f"DROP VIEW {view}")
        yield prefix


def hts_visit_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest HIV testing visit per site and register number, enriched with result, person and age."""
    target_path = new_scratch_path(spark, "mart")
    load_visit_snapshot(ClinicTables.in_folder(spark, data_dir), target_path)
    return (
        get_visit_table(spark, target_path)
        .read()
        .drop("last_seq", "hts_id", "date_created")
    )


def hts_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the testing register as JSON change messages and return them."""
    feed_path = new_scratch_path(spark, "change-feed")
    publish_changes(
        read_table(spark, data_dir, "hts_tests"), "hts", "hts_id", feed_path, seq=0
    )
    return spark.read.schema("hts_id string, site_id string, payload string").parquet(
        feed_path
    )


def validate_lab_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined laboratory orders with their reject reasons."""
    output_dir = new_scratch_path(spark, "validation")
    log.info(
        "Rejected orders: %s",
        quarantine_orders(read_table(spark, data_dir, "lab_orders"), output_dir),
    )
    rejected_df = read_table(spark, output_dir, REJECTED)
    return rejected_df.select(
        "row_id", "task_id", "encounter_facility_id", "last_updated", "reject_reason"
    )


def pending_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume statistics for the initial load of the viral-load mart."""
    return summarize_pending_load(
        _read_viral_load_orders(spark, data_dir), GO_LIVE_DATE
    )


def approx_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of people, encounters and facilities per laboratory and month."""
    return estimate_monthly_volumes(read_table(spark, data_dir, "lab_orders"))


def mart_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting watermark and inserted, updated and failed counts for each daily viral-load mart load."""
    return audit_daily_loads(_read_viral_load_orders(spark, data_dir), GO_LIVE_DATE)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows updated since go-live, paginated for a downstream consumer."""
    return paginate(
        read_table(spark, data_dir, "lab_orders").select(
            "row_id", "task_id", "last_updated"
        ),
        GO_LIVE_DATE,
    )


def warehouse_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial refresh of all nine warehouse-fed marts from catalog sources and return the load report."""
    marts = build_warehouse_marts(GO_LIVE_DATE, PILOT_FACILITY, PILOT_START)
    with _temporary_catalog_tables(spark, data_dir) as prefix:
        sources = {
            name: f"{prefix}_{PROGRAMME_BY_MART.get(name, 'orders')}" for name in marts
        }
        return refresh_marts(
            spark, marts, sources, new_scratch_path(spark, "marts")
        ).drop("error")
