"""Predefined monitoring queries over a data directory. Queries that export reports use a new scratch directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import GO_LIVE_DATE, REPORT_DATE
from carelake.monitoring import orders, reconciliation, submissions
from carelake.monitoring.turnaround import summarize_turnaround_by_province
from carelake.runtime import new_scratch_path
from carelake.sources.tables import read_table

log = logging.getLogger(__name__)


def _load_monitoring_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, orders.OrderScope]:
    """Return all orders, a roster of all registered facilities, and the default scope (central lab viral loads)."""
    roster = orders.build_facility_roster(read_table(spark, data_dir, "facilities"))
    return read_table(spark, data_dir, "lab_orders"), roster, orders.OrderScope()


def _load_reconciliation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = reconciliation.clinic_requests(
        read_table(spark, data_dir, "investigations")
    )
    return requests, read_table(spark, data_dir, "lab_orders")


def facility_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's viral-load request counts (report date and since go-live) and latest request time."""
    return orders.summarize_request_activity(
        *_load_monitoring_inputs(spark, data_dir),
        day=REPORT_DATE,
        since=GO_LIVE_DATE.date()
    )


def facility_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each facility's viral-load requests by status for the week ending on the report date."""
    counts = orders.count_requests_by_status(
        *_load_monitoring_inputs(spark, data_dir), end=REPORT_DATE
    )
    return orders.publish_status_counts(counts, new_scratch_path(spark, "statuses"))


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct viral-load order rows for the week ending on the report date."""
    return orders.list_orders(
        *_load_monitoring_inputs(spark, data_dir), end=REPORT_DATE
    )


def daily_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which facilities sent viral-load orders on the report date, and how many."""
    return orders.run_daily_check(
        *_load_monitoring_inputs(spark, data_dir),
        REPORT_DATE,
        new_scratch_path(spark, "daily-check")
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each clinic request has a matching warehouse order."""
    output_dir = new_scratch_path(spark, "reconciliation")
    reconciled_df, counts = reconciliation.run_reconciliation(
        *_load_reconciliation_inputs(spark, data_dir), output_dir
    )
    log.info("Reconciled requests: %s", counts)
    return reconciled_df


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched clinic requests and unmatched warehouse orders per facility."""
    return reconciliation.summarize_gaps(
        *_load_reconciliation_inputs(spark, data_dir), REPORT_DATE
    )


def unrequested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse orders with no matching clinic request."""
    return reconciliation.find_orders_without_request(
        *_load_reconciliation_inputs(spark, data_dir)
    )


def submission_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each registered site submitted a month-end backup in July, August and September."""
    backups = read_table(spark, data_dir, "backup_submissions")
    facilities = read_table(spark, data_dir, "facilities")
    return submissions.run_compliance_report(
        backups, facilities, new_scratch_path(spark, "compliance")
    )


def submission_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's last backup day and backup count for each July, August and September."""
    return submissions.summarize_monthly_submissions(
        read_table(spark, data_dir, "backup_submissions")
    )


def site_dump_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the site dumps awaiting extraction, with their sizes and a corruption flag."""
    return submissions.build_dump_inventory(
        read_table(spark, data_dir, "backup_submissions")
    )


def turnaround_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed orders and turnaround time by province and laboratory."""
    return summarize_turnaround_by_province(
        read_table(spark, data_dir, "lab_orders"),
        read_table(spark, data_dir, "facilities"),
    )
