"""Check each query against the SQL statement of the same name in DuckDB, using data with nulls and skewed keys."""

from importlib import import_module

import pytest

from tests.support import assert_same_table, get_initial_plan, run_sql

PACKAGES = (
    "sources",
    "marts",
    "monitoring",
    "surveillance",
    "linkage",
    "plans",
    "profiling",
    "ml",
    "text",
)


def _iter_queries_with_sql():
    for package in PACKAGES:
        queries_module, sql_module = (
            import_module(f"carelake.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(queries_module).items():
            is_public_query = getattr(
                query, "__module__", None
            ) == queries_module.__name__ and not name.startswith("_")
            if is_public_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(_iter_queries_with_sql()))
def test_query_matches_sql_and_avoids_cross_joins_and_python_udfs(
    spark, rough_dir, stored_plans, query, statement
):
    # The plans of intermediate writes and checkpoints are checked along with the plan of the result.
    result_df = query(spark, rough_dir)
    assert_same_table(result_df.toArrow(), run_sql(rough_dir, statement))
    plan = "".join([*stored_plans, get_initial_plan(result_df)])
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
