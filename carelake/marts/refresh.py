"""Refresh all warehouse-fed marts in one run from named catalog tables and views."""

import logging
from collections.abc import Mapping
from dataclasses import astuple
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelake.marts import laboratory, programmes
from carelake.marts.loading import Mart, load_mart
from carelake.runtime import run_concurrently
from carelake.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Source programme for each mart built from programme reports. All other marts are built from laboratory orders.
PROGRAMME_BY_MART = {
    "hts_report_mart": "hts",
    "malaria_mart": "malaria",
    "sti_mart": "sti",
    "viral_load_mart": "viral_load",
    "antenatal_mart": "anc",
    "neonatal_mart": "neonatal",
}

_REPORT_SCHEMA = """
    mart string, fetched bigint, set_aside bigint, inserted bigint, updated bigint, resume_mark timestamp_ntz,
    error string
"""


def build_warehouse_marts(
    go_live: datetime, facility_id: str, facility_start: datetime
) -> dict[str, Mart]:
    """Return the nine mart definitions by name.

    The lab statistics and neonatal marts start at `go_live`. The facility mart covers only `facility_id`.
    """
    return {
        "lab_statistics_mart": laboratory.lab_statistics(start=go_live),
        "facility_lab_orders_mart": laboratory.facility_orders(
            facility_id, facility_start
        ),
        "lab_history_mart": laboratory.order_history(),
        "hts_report_mart": programmes.hiv_testing(),
        "malaria_mart": programmes.malaria(),
        "sti_mart": programmes.sti(),
        "viral_load_mart": programmes.viral_load(),
        "antenatal_mart": programmes.antenatal_history(),
        "neonatal_mart": programmes.neonatal(go_live),
    }


def refresh_marts(
    spark: SparkSession,
    marts: Mapping[str, Mart],
    sources: Mapping[str, str],
    root: str,
) -> DataFrame:
    """Incrementally load each mart in `sources` from its table or view into `<root>/<mart>`, using its own watermark.

    Returns one row per mart with the number of source rows `fetched`, `set_aside` (invalid key), `inserted` (new key)
    and `updated` (existing key), plus the watermark for the next load (`resume_mark`). A failed mart reports only its
    `error`; it is left unchanged and doesn't stop the other loads.
    """

    def refresh_mart(name: str, mart: Mart) -> tuple:
        target_path = f"{root}/{name}"
        try:
            spark.catalog.refreshTable(sources[name])
            report = load_mart(mart, spark.table(sources[name]), target_path)
        except Exception as error:
            log.exception("Could not load %s from %s", name, sources[name])
            return (
                name,
                None,
                None,
                None,
                None,
                None,
                f"{type(error).__name__}: {error}",
            )
        watermark = mart.table(spark, target_path).latest_time(mart.cursor)
        return (
            name,
            sum(astuple(report)),
            report.set_aside,
            report.inserted,
            report.updated + report.unchanged,
            watermark,
            None,
        )

    reports = run_concurrently(
        spark, {name: partial(refresh_mart, name, marts[name]) for name in sources}
    )
    return create_small_dataframe(spark, reports.values(), _REPORT_SCHEMA)
