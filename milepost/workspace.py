"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.storage import StoragePath

_log = logging.getLogger(__name__)

_PROCESS_FOLDER = f"milepost-{uuid.uuid4().hex}"

# Paths allocated by new_checkpoint_path in the caller's innermost workspace. Cleanup removes only these paths.
_workspace: ContextVar[list[str] | None] = ContextVar("workspace", default=None)


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = f"file:{_get_local_temp_dir().name}"
    path = f"{base_dir.rstrip('/')}/{_PROCESS_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"
    if (tracked_paths := _workspace.get()) is not None:
        tracked_paths.append(path)
    return path


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="milepost-", ignore_cleanup_errors=True)


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoint paths allocated in this context on exit. Write or collect results before exiting.

    Jobs on other threads have their own workspaces and are not affected.
    """
    tracked_paths: list[str] = []
    token = _workspace.set(tracked_paths)
    try:
        yield
    finally:
        _workspace.reset(token)
        for path in tracked_paths:
            StoragePath(spark, path).remove()


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating the lineage and giving Spark a known size."""
    return _materialize_to_parquet(
        rows, new_checkpoint_path(rows.sparkSession, label), codec
    )


def materialize_result(
    spark: SparkSession,
    label: str,
    compute: Callable[[], DataFrame],
    codec: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created.

    Set ``rows_per_file`` for highly compressible data. Otherwise millions of rows end up in a single row group,
    which only one task can read.
    """
    path = new_checkpoint_path(spark, label)
    with temporary_workspace(spark):
        return _materialize_to_parquet(compute(), path, codec, rows_per_file)


class IterationState:
    """Checkpointed state of an iterative job. Only the latest version is kept on disk."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous version, then delete that version."""
        previous_path, self._path = self._path, new_checkpoint_path(
            rows.sparkSession, self._label
        )
        current_df = _materialize_to_parquet(rows, self._path)
        if previous_path:
            StoragePath(rows.sparkSession, previous_path).remove()
        return current_df


def _materialize_to_parquet(
    rows: DataFrame,
    path: str,
    codec: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path, compression=codec)
    _log.info("Stored the intermediate table %s", path.rpartition("/")[2])
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
