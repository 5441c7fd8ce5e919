"""Test helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table: str, *rows: dict) -> pa.Table:
    """Build an Arrow table from rows using a source table's schema. Omitted fields are null."""
    return pa.Table.from_pylist(
        list(rows), pq.read_schema(f"{data_folder('sf0.001')}/{table}.parquet")
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name}: {actual_row} is not {expected_row}")


def rows_of(table: DataFrame, columns: str = "*") -> Counter:
    """Collect the space-separated `columns` as a multiset of row tuples."""
    return Counter(map(tuple, table.select(*columns.split()).collect()))


def assert_rows(table: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that the space-separated `columns` contain exactly the expected rows, in any order."""
    assert rows_of(table, columns) == Counter(expected)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, for checking that no files changed."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_part_files(folder: Path) -> str:
    """Read and concatenate the part files of a Spark output folder in filename order."""
    return "".join(path.read_text() for path in sorted(folder.glob("part-*")))


def get_initial_plan(table: DataFrame) -> str:
    """Return the physical plan without running the query."""
    return table._jdf.queryExecution().executedPlan().toString()


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the file scans in a plan whose output is shuffled or broadcast before any join."""
    ancestors, shuffled_scans = [], []
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        exchanges_and_joins = [
            node for _, node in ancestors if re.search(r"Exchange |Join ", node)
        ]
        if (
            "FileScan" in line
            and exchanges_and_joins
            and "Exchange " in exchanges_and_joins[-1]
        ):
            shuffled_scans.append(line)
        ancestors.append((depth, line))
    return shuffled_scans


def get_final_plan(table: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    table.collect()
    return get_initial_plan(table).rsplit("== Initial Plan ==", 1)[0]


def get_shuffle_row_counts(collected_df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle of an already collected query, excluding subqueries."""
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    for node in nodes:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = map(node.children().apply, range(node.children().size()))
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return counts


def assert_loads_without_library(*helpers) -> None:
    """Assert that the helpers unpickle without carelake installed, as they must when shipped to executors in a task."""
    script = "import pickle, sys; sys.modules['carelake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(helpers), check=True
    )
