import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from carelake.defaults import AS_OF_DATE
from carelake.linkage import sql as linkage_sql
from carelake.linkage.cascade import LINKED, UNMATCHED
from carelake.plans import sql
from carelake.plans.sql_chain import run_sql_chain
from carelake.plans.surveillance_run import SurveillanceInputs, SurveillanceRun
from carelake.sources.tables import ClinicTables, read_table, create_small_dataframe
from carelake.surveillance import diagnoses, events, families
from carelake.surveillance import sql as surveillance_sql
from carelake.text.lemmas import lemmatize
from carelake.text.term_weights import compute_tf_idf_weights
from tests.support import (
    assert_rows,
    assert_same_table,
    data_folder,
    get_file_mtimes,
    get_final_plan,
    rows_of,
    run_sql,
)


def test_sql_chain_binds_parameters_and_drops_temp_views(spark):
    statements = {
        "tagged": "SELECT id, :tag AS tag FROM numbers",
        "last_tag": "SELECT max(id), max(tag) FROM tagged",
    }
    results = run_sql_chain(
        spark, {"numbers": spark.range(3)}, statements, {"tag": "x' OR '1' = '1"}
    )
    assert not spark.catalog.tableExists("tagged")
    assert_rows(results["last_tag"], "*", (2, "x' OR '1' = '1"))


def test_sql_chain_does_not_replace_existing_temp_views(spark):
    spark.range(1).createTempView("mine")
    with pytest.raises(AnalysisException):
        run_sql_chain(spark, {"mine": spark.range(5)}, {})
    assert spark.table("mine").count() == 1 and spark.catalog.dropTempView("mine")


def test_run_resumed_after_failure_produces_expected_ledger_and_outputs(
    spark, tmp_path, monkeypatch
):
    data_dir = data_folder("sf0.001")
    run = SurveillanceRun(
        SurveillanceInputs.in_folder(spark, data_dir), str(tmp_path), AS_OF_DATE
    )
    with pytest.raises(ValueError, match="at least one site"):
        run.run(sites_per_wave=0)
    assert run.run_wave(max_sites=40) == 40
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(events, "transfers", lambda _: 1 / 0)
        run.run_wave(max_sites=25)
    assert rows_of(run.ledger(), "status")[("failed",)] == 25

    resumed_run = SurveillanceRun(
        SurveillanceInputs.in_folder(spark, data_dir), str(tmp_path), AS_OF_DATE
    )
    ledger = resumed_run.run().drop("wave", "logged_at").toArrow()
    assert_same_table(ledger, run_sql(data_dir, sql.SURVEILLANCE_EXTRACT_RUN))

    completed_sites_filter = f"site_id IN (SELECT site_id FROM ({sql.SURVEILLANCE_EXTRACT_RUN}) WHERE status = 'completed')"
    statements = {
        "demographics": surveillance_sql.DEMOGRAPHICS,
        "transfer_events": surveillance_sql.TRANSFER_EVENTS,
        "linkage_stats": linkage_sql.LINKAGE_STATS,
    }
    for name, statement in statements.items():
        expected = run_sql(
            data_dir, f"FROM ({statement}) WHERE {completed_sites_filter}"
        )
        assert_same_table(resumed_run.read_output(name).toArrow(), expected)
    output_line_counts = rows_of(resumed_run.read_output(LINKED), "line_no") + rows_of(
        resumed_run.read_output(UNMATCHED), "line_no"
    )
    expected_lines = run_sql(data_dir, linkage_sql.LINK_LAB_RESULTS)[
        "line_no"
    ].to_pylist()
    assert sorted(line for (line,) in output_line_counts.elements()) == sorted(
        expected_lines
    )

    mtimes_before = get_file_mtimes(tmp_path)
    resumed_run.run()
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.fixture
def plans_of(spark, configure, monkeypatch):
    """Disable automatic broadcasts and return a function that gets the physical plans of a job and its checkpoints."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls, plans = type(spark.range(0)), []

    def record_plan_and_checkpoint(df, original_checkpoint=dataframe_cls.checkpoint):
        plans.append(get_final_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return lambda result_df: "\n".join([*plans, get_final_plan(result_df)])


def _count_parquet_scans(plans: str) -> Counter:
    return Counter(re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plans))


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (
            diagnoses.negative_results,
            {"investigations": 1, "hts_tests": 1, "visits": 1},
        ),
        (
            families.infants_with_mothers,
            {"art_records": 2, "persons": 2, "investigations": 3},
        ),
    ],
)
def test_derived_tables_are_computed_once(spark, plans_of, job, scans):
    assert (
        _count_parquet_scans(
            plans_of(job(ClinicTables.in_folder(spark, data_folder("sf0.001"))))
        )
        == scans
    )


def test_tf_idf_scans_documents_once_without_sorting(spark, plans_of):
    plans = plans_of(
        compute_tf_idf_weights(read_table(spark, data_folder("sf0.001"), "documents"))
    )
    assert _count_parquet_scans(plans) == {"documents": 1} and not re.search(
        r"Sort \[|Window", plans
    )


def test_lemmatize_scans_documents_once_without_shuffling_them(spark, plans_of):
    documents_df = read_table(spark, data_folder("sf0.001"), "documents")
    lemmatized_df = lemmatize(
        documents_df, create_small_dataframe(spark, [["wolf"]], "word string")
    )
    assert _count_parquet_scans(plans_of(lemmatized_df)) == {
        "documents": 1
    } and "Exchange" not in get_final_plan(lemmatized_df)


def test_site_filter_is_pushed_down_to_scans(spark):
    clinic_tables = ClinicTables.in_folder(spark, data_folder("sf0.001"))
    assert "In(site_id" in get_final_plan(
        clinic_tables.at_sites(
            create_small_dataframe(spark, [["A"], ["B"]], "site_id string")
        ).visits
    )
