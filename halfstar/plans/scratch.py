"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives Spark accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.sizes import (
    fits_broadcast,
    has_hash_join,
    get_shuffle_partitions,
    estimate_max_output_files,
)
from halfstar.session import is_local, settings
from halfstar.sources.files import ScratchFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)
_get_scratch_folder = cache(ScratchFolder)
# Concurrent threads must share one ScratchFolder, since only the instance that allocated a path may delete it.
_folder_lock = Lock()


def scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a new temporary path that is accessible to all executors and lasts until the application exits."""
    return _folder(spark).new_path(name)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to scratch storage and read it back in `read_session` (by default, its own session)."""
    return _materialize_in_scope(
        _scoped_paths.get(), df, read_session or df.sparkSession
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of large inputs, since the result may be small enough to broadcast.

    An aggregate of small inputs stays lazy, because recomputing it is cheaper than writing it.
    """
    return df if fits_broadcast(df) else materialize(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that materializes a result in the enclosing scope, so that it outlives the block.
    """
    outer_paths, paths = _scoped_paths.get(), []
    token = _scoped_paths.set(paths)
    try:
        yield lambda result: _materialize_in_scope(outer_paths, result, spark)
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _folder(spark).free(path)


class IterationMaterializer:
    """Materializes the state of each iteration, and deletes it as soon as the next one is written."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Materialize `state`. This invalidates the DataFrame returned by the previous call."""
        spark = state.sparkSession
        previous_path, self._path = self._path, scratch_path(spark, "state")
        materialized = _write_and_read(state, self._path, spark)
        if previous_path:
            _folder(spark).free(previous_path)
        return materialized

    def clear(self, spark: SparkSession) -> None:
        """Delete the last materialized state."""
        if self._path:
            _folder(spark).free(self._path)
        self._path = None


def _materialize_in_scope(
    scope_paths: list[str] | None, df: DataFrame, read_session: SparkSession
) -> DataFrame:
    path = scratch_path(read_session)
    if scope_paths is not None:
        scope_paths.append(path)
    return _write_and_read(df, path, read_session)


def _write_and_read(df: DataFrame, path: str, read_session: SparkSession) -> DataFrame:
    # Coalesce small tables, since one file per shuffle partition slows down every downstream read. Skip hash joins: a
    # task that processes many of their partitions in sequence would run out of memory, however few rows they have.
    if (n_files := estimate_max_output_files(df)) < get_shuffle_partitions(
        df
    ) and not has_hash_join(df):
        df = df.coalesce(n_files)
    # The shuffle files are never read after the write, so clean them up without waiting for garbage collection.
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession) -> ScratchFolder:
    with _folder_lock:
        return _get_scratch_folder(spark.sparkContext, _get_checkpoint_dir(spark))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()
