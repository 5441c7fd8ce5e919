"""CLI commands for monitoring, record linkage and surveillance.

Input tables are Parquet paths or catalog names. Lists, logs and extracts may also be .csv files with a header row.
"""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from carelake.linkage.cascade import run_linkage
from carelake.linkage.extract import write_clean_extract
from carelake.linkage.retries import LinkageStore
from carelake.monitoring import orders as order_reports
from carelake.monitoring.orders import OrderScope
from carelake.monitoring.reconciliation import clinic_requests, run_reconciliation
from carelake.monitoring.submissions import build_dump_inventory, run_compliance_report
from carelake.plans.sql_chain import run_sql_chain
from carelake.plans.surveillance_run import SurveillanceInputs, SurveillanceRun
from carelake.sources import schemas
from carelake.sources.csv_files import export_csv, read_csv
from carelake.sources.dumps import RestoredDumps
from carelake.sources.listing import list_files
from carelake.sources.tables import ClinicTables, read_source, read_table, write_table
from carelake.surveillance.tuberculosis import run_screening_study

# A CSV file is only splittable across tasks if it has no multi-line records.
CsvRows = Literal["multi-line", "single-line"]


def _read_input_table(
    spark: SparkSession,
    path: str,
    schema: str,
    line_numbers: bool = False,
    csv_rows: CsvRows = "multi-line",
) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(
            spark, path, schema, line_numbers, line_breaks=csv_rows == "multi-line"
        )
    return read_source(spark, path)


def _read_registry(spark: SparkSession, path: str) -> DataFrame:
    return _read_input_table(spark, path, schemas.FACILITY_REGISTRY, line_numbers=True)


def _read_extract(spark: SparkSession, path: str, csv_rows: CsvRows) -> DataFrame:
    return _read_input_table(
        spark, path, schemas.LAB_EXTRACT, line_numbers=True, csv_rows=csv_rows
    )


def _read_orders_and_roster(
    spark: SparkSession, orders: str, roster: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, orders), order_reports.build_facility_roster(
        _read_registry(spark, roster)
    )


def facility_activity(
    spark: SparkSession,
    orders: str,
    roster: str,
    day: date,
    since: date,
    output: str,
    lab: str = OrderScope.lab,
    test_type: str = OrderScope.test_type,
) -> None:
    """Report each roster facility's requests on a given day and since a start date, plus its latest request."""
    activity_df = order_reports.summarize_request_activity(
        *_read_orders_and_roster(spark, orders, roster),
        OrderScope(lab, test_type),
        day,
        since,
    )
    export_csv(activity_df, output, "facility_activity")


def facility_statuses(
    spark: SparkSession,
    orders: str,
    roster: str,
    end: date,
    output: str,
    start: date | None = None,
    lab: str = OrderScope.lab,
    test_type: str = OrderScope.test_type,
) -> None:
    """Count each roster facility's requests by status over a date range (one week by default)."""
    counts_df = order_reports.count_requests_by_status(
        *_read_orders_and_roster(spark, orders, roster),
        OrderScope(lab, test_type),
        end,
        start,
    )
    order_reports.publish_status_counts(counts_df, output)


def order_listing(
    spark: SparkSession,
    orders: str,
    roster: str,
    end: date,
    output: str,
    start: date | None = None,
    lab: str = OrderScope.lab,
    test_type: str = OrderScope.test_type,
) -> None:
    """List the distinct order rows for roster facilities over a date range (one week by default)."""
    listing_df = order_reports.list_orders(
        *_read_orders_and_roster(spark, orders, roster),
        OrderScope(lab, test_type),
        end,
        start,
    )
    export_csv(listing_df, output, "order_listing")


def daily_check(
    spark: SparkSession,
    orders: str,
    roster: str,
    day: date,
    output: str,
    lab: str = OrderScope.lab,
    test_type: str = OrderScope.test_type,
) -> None:
    """Write the daily report of facilities with and without orders on a given day."""
    order_reports.run_daily_check(
        *_read_orders_and_roster(spark, orders, roster),
        OrderScope(lab, test_type),
        day,
        output,
    )


def reconcile(
    spark: SparkSession,
    requests: str,
    orders: str,
    output: str,
    csv_rows: CsvRows = "multi-line",
) -> None:
    """Flag each clinic request (from a flat list or the investigations table) by whether it has a matching order."""
    requests_df = _read_input_table(
        spark, requests, schemas.CLINIC_REQUEST_LIST, csv_rows=csv_rows
    )
    flat_requests_df = (
        clinic_requests(requests_df)
        if "request" in requests_df.columns
        else requests_df
    )
    orders_df = _read_input_table(
        spark, orders, schemas.WAREHOUSE_ORDER_LIST, csv_rows=csv_rows
    )
    _, counts = run_reconciliation(flat_requests_df, orders_df, output)
    print(counts)


def submission_compliance(
    spark: SparkSession, log: str, registry: str, output: str
) -> None:
    """Flag which sites submitted a month-end backup in July, August and September."""
    run_compliance_report(
        _read_input_table(spark, log, schemas.SUBMISSION_LOG),
        _read_registry(spark, registry),
        output,
    )


def list_dumps(spark: SparkSession, folder: str, output: str) -> None:
    """Write an inventory of the site dumps in a directory and its subdirectories, without reading their contents."""
    export_csv(build_dump_inventory(list_files(spark, folder)), output, "site_dumps")


def clean_extract(
    spark: SparkSession,
    extract: str,
    as_of: date,
    output: str,
    csv_rows: CsvRows = "multi-line",
) -> None:
    """Clean the laboratory extract and write it as Parquet."""
    write_clean_extract(_read_extract(spark, extract, csv_rows), as_of.year, output)


def link_results(
    spark: SparkSession,
    extract: str,
    clinic: str,
    as_of: date,
    output: str,
    csv_rows: CsvRows = "multi-line",
) -> None:
    """Link the samples in the laboratory extract to patients in the clinic tables."""
    samples_df = _read_extract(spark, extract, csv_rows)
    result = run_linkage(
        samples_df, ClinicTables.in_folder(spark, clinic), as_of.year, output
    )
    print(f"Samples left after each tier: {result.left_after_tier}")


def retry_unmatched(
    spark: SparkSession, linkage: str, clinic: str, as_of: date
) -> None:
    """Retry linkage for a previous run's unmatched samples, and add the new links to that run's output directory."""
    print(
        LinkageStore(spark, linkage).retry(
            ClinicTables.in_folder(spark, clinic), as_of.year
        )
    )


def extract_surveillance(
    spark: SparkSession,
    data: str,
    as_of: datetime,
    output: str,
    sites_per_wave: int | None = None,
) -> None:
    """Write all case surveillance tables, skipping sites already recorded in the output ledger."""
    ledger_df = SurveillanceRun(
        SurveillanceInputs.in_folder(spark, data), output, as_of
    ).run(sites_per_wave)
    ledger_df.groupBy("status").count().show()


def extract_tb_study(spark: SparkSession, clinic: str, output: str) -> None:
    """Write the TB screening study's cohort and LAM tests."""
    run_screening_study(ClinicTables.in_folder(spark, clinic), output)


def run_sql(
    spark: SparkSession,
    data: str,
    tables: Sequence[str],
    files: Sequence[str],
    output: str,
    parameters: Sequence[str] = (),
) -> None:
    """Run SQL files in sequence and write the final result.

    Each result is named after its file. Parameters are given as name=value and bound to markers such as :name.
    """
    statements = {Path(file).stem: Path(file).read_text() for file in files}
    sql_params = dict(parameter.split("=", 1) for parameter in parameters)
    results = run_sql_chain(
        spark,
        {name: read_table(spark, data, name) for name in tables},
        statements,
        sql_params,
    )
    name, final_df = results.popitem()
    write_table(final_df, output, name)


def restore_dumps(
    spark: SparkSession, folder: str, output: str, encoding: str = "utf-8"
) -> None:
    """Restore all SQL dumps under a directory (one subdirectory per site) into typed tables."""
    restored_dumps = RestoredDumps(spark, output).restore(folder, encoding)
    restored_dumps.ledger().groupBy("status", "problem").count().show(truncate=False)
    print(f"Tables: {', '.join(restored_dumps.table_names())}")


COMMANDS = (
    facility_activity,
    facility_statuses,
    order_listing,
    daily_check,
    reconcile,
    submission_compliance,
    list_dumps,
    clean_extract,
    link_results,
    retry_unmatched,
    extract_surveillance,
    extract_tb_study,
    run_sql,
    restore_dumps,
)
