"""Cluster utilities for jobs: shared scratch storage, reliable checkpoints and concurrent actions."""

import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from carelake.sources.filesystem import Folder

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_checkpoint_lock = threading.Lock()
_settings_lock = threading.RLock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A session confined to one process falls back on a temporary folder. On a cluster the setting is required,
    because files on one machine's disk are lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="carelake-"))
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_scratch_scope.get() or get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared folder. It is deleted on exit, so save results elsewhere first."""
    with Folder(spark, get_shared_folder(spark)).draft_folder(purpose) as staging:
        yield staging.path


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Place every `new_scratch_path` this thread requests within the block under a single `working_folder`."""
    with working_folder(spark, purpose) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, so that later reads return the same rows even after executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` with `materialize` and compute the named aggregates over all rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within the block and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use when per-row work is too expensive to size partitions by bytes."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[Key, Callable[[], Result]],
    max_workers: int = 8,
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a helper module by value with the tasks that call it, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
