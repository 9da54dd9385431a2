"""Intermediate results that outlive an executor, in the shared folder named by ``spark.checkpoint.dir``."""

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lapwise.errors import ConfigurationError
from lapwise.sources import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.RLock()
# Maps (session, setting) to the original value followed by the active overrides.
_setting_values: dict[tuple[SparkSession, str], list[str]] = {}
_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may only be left unset in local mode."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lapwise-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a path in the shared folder that is unique across runs."""
    return files.join(get_shared_folder(spark), f"lapwise-{label}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder for tasks to write to and return its URI. It is cleaned up like a materialized table."""
    path = files.to_absolute_uri(spark, make_unique_path(spark, "scratch"))
    files.make_folder(spark, path)
    _schedule_removal(spark, path)
    return path


def materialize(rows: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Write ``rows`` to a temporary table in the shared folder and read it back, for reuse or to truncate lineage.

    Unlike a checkpoint, a Parquet table has a known size and supports column pruning, so Spark plans downstream queries
    with accurate statistics. The table is deleted when the application exits. ``options`` are passed to the writer.
    """
    path = make_unique_path(rows.sparkSession, "stage")
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return _register_temporary_table(path, rows)


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm. Writing one iteration deletes the previous one."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` like :func:`materialize`. This invalidates the DataFrame from the previous call."""
        spark = rows.sparkSession
        previous_path, self._path = self._path, make_unique_path(spark, "stage")
        rows.write.parquet(self._path)
        if previous_path:
            files.remove_if_temporary(spark, previous_path)
        return _register_temporary_table(self._path, rows)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete its intermediate tables and shuffle files."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = make_unique_path(spark, "stage")
        with short_lived_tables(spark), eager_shuffle_cleanup(spark):
            result = operator(rows, *args, **kwargs)
            result.write.parquet(path)
        return _register_temporary_table(path, result)

    return wrapper


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote in this context. Long-running jobs require this."""
    created_paths: list[str] = []
    token = _tables_in_scope.set(created_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in created_paths:
            files.remove_if_temporary(spark, path)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the context.

    Contexts in different threads may overlap in any order. The most recent active override takes precedence, and the
    original value is restored when the last context exits.
    """
    with _settings_lock:
        values = _setting_values.setdefault((spark, name), [spark.conf.get(name)])
        spark.conf.set(name, value)
        values.append(value)
    try:
        yield
    finally:
        with _settings_lock:
            del values[-1 - values[::-1].index(value)]
            spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _setting_values[spark, name]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete the shuffle files of each write in this context as soon as the write completes.

    Spark otherwise keeps them until garbage collection, so a job's large shuffles would accumulate on disk.
    """
    return temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def cached(rows: DataFrame, merge_partitions: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lost cache blocks are recomputed from lineage."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    try:
        yield _persist_adaptively(rows) if merge_partitions else rows.persist()
    finally:
        rows.unpersist()


def _register_temporary_table(path: str, written_df: DataFrame) -> DataFrame:
    """Schedule a newly written table for removal and read it back."""
    _schedule_removal(written_df.sparkSession, path)
    return written_df.sparkSession.read.schema(written_df.schema).parquet(path)


def _schedule_removal(spark: SparkSession, path: str) -> None:
    files.remove_at_exit(spark, path)
    _tables_in_scope.get([]).append(path)


def _persist_adaptively(rows: DataFrame) -> DataFrame:
    """Persist with AQE coalescing. By default, every shuffle partition is cached and would become an output file.

    Spark reads the setting when ``persist`` is called, so it is overridden only for that call.
    """
    with _settings_lock, temporary_setting(
        rows.sparkSession, _ADAPTIVE_CACHE_SETTING, "true"
    ):
        return rows.persist()
