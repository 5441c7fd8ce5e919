"""Run a sequence of SQL statements in which each can reference the results of earlier ones."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql_chain(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statements: Mapping[str, str],
    parameters: Mapping[str, Any] | None = None,
) -> dict[str, DataFrame]:
    """Return each statement's result, keyed by statement name.

    A statement can reference `tables` and earlier statements by name. Markers such as `:result` are bound from
    `parameters`, never interpolated into the SQL. Evaluation is lazy, so Spark optimises the chain as one query. The
    temp views exist only while the chain is resolved, and a name that collides with an existing one raises an error.
    """
    view_names: list[str] = []

    def register_view(name: str, df: DataFrame) -> DataFrame:
        df.createTempView(name)
        view_names.append(name)
        return df

    try:
        for name, df in tables.items():
            register_view(name, df)
        return {
            name: register_view(name, spark.sql(query, args=dict(parameters or {})))
            for name, query in statements.items()
        }
    finally:
        for name in view_names:
            spark.catalog.dropTempView(name)
