from types import SimpleNamespace

import pytest

from carelake.runtime import (
    is_local_mode,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
    session_settings,
    get_shared_folder,
)
from carelake.sources.filesystem import Folder
from carelake.sources.listing import open_in_task
from carelake.text.perceptron import Perceptron
from carelake.text.token_features import Tokens
from tests.support import assert_loads_without_library


def _make_stub_session(master: str) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory configured."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_stub_session(master))


def test_is_local_mode_excludes_local_cluster_and_yarn():
    masters = ["local", "local[*]", "local[4,2]", "local-cluster[2,1,1024]", "yarn"]
    assert [is_local_mode(_make_stub_session(master)) for master in masters] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_run_concurrently_returns_results_by_key_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {"a": spark.range(2).count, "b": spark.range(3).count}
    ) == {"a": 2, "b": 3}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})


def test_scratch_scope_deletes_only_paths_created_inside_it(spark):
    outside_path = new_scratch_path(spark, "outside")
    with scratch_scope(spark, "scope"):
        inside_path = new_scratch_path(spark, "inside")
        for path in (inside_path, outside_path):
            spark.range(1).write.parquet(path)
    assert (
        Folder(spark, outside_path).names() and not Folder(spark, inside_path).names()
    )
    assert "scope" not in new_scratch_path(spark, "after")


def test_session_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "99", "made.up.setting": "on"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        assert list(map(spark.conf.get, overrides)) == ["99", "on"] and 1 / 0
    assert [spark.conf.get(name, None) for name in overrides] == ["4", None]


def test_task_helpers_load_without_library_installed():
    assert_loads_without_library(Perceptron(), Tokens, open_in_task)
