"""Predefined multi-step queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import AS_OF_DATE
from carelake.plans.sql_chain import run_sql_chain
from carelake.plans.surveillance_run import SurveillanceInputs, SurveillanceRun
from carelake.runtime import new_scratch_path
from carelake.sources.tables import read_table
from carelake.surveillance.diagnoses import POSITIVE_RESULT

# Each person's earliest tests with a given result. The earliest time is found by aggregation, because RANK() would
# sort all of a person's tied rows in one task.
EARLIEST_TESTS_CHAIN = {
    "qualifying_tests": """
        SELECT h.hts_id, h.site_id, i.person_id, h.test_time, h.purpose
        FROM site_hts_tests h
        JOIN site_investigations i
          ON i.site_id = h.site_id AND i.person_investigation_id = h.laboratory_investigation_id
        WHERE i.result = :result AND i.person_id IS NOT NULL AND h.test_time IS NOT NULL
    """,
    "earliest_test_times": """
        SELECT site_id, person_id, min(test_time) AS test_time, min_by(tests, test_time) AS tied_rows
        FROM (SELECT site_id, person_id, test_time, count(*) AS tests FROM qualifying_tests GROUP BY ALL)
        GROUP BY ALL
    """,
    "earliest_tests": """
        SELECT hts_id, site_id, person_id, test_time, purpose, tied_rows
        FROM qualifying_tests JOIN earliest_test_times USING (site_id, person_id, test_time)
    """,
}


def sql_over_site_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's earliest positive tests, including ties, using a chain of SQL statements."""
    tables = {
        f"site_{name}": read_table(spark, data_dir, name)
        for name in ("hts_tests", "investigations")
    }
    return run_sql_chain(
        spark, tables, EARLIEST_TESTS_CHAIN, {"result": POSITIVE_RESULT}
    )["earliest_tests"]


def surveillance_extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full surveillance extraction into a new scratch directory and return its per-site status ledger."""
    extraction = SurveillanceRun(
        SurveillanceInputs.in_folder(spark, data_dir),
        new_scratch_path(spark, "surveillance"),
        AS_OF_DATE,
    )
    return extraction.run().drop("wave", "logged_at")
