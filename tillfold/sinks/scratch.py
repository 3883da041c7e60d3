"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillfold.operators.partitioning import read_in_small_splits
from tillfold.sinks.files import Location, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_temp_folder(spark: SparkSession, label: str) -> OwnFolder:
    folder = OwnFolder.create(
        Location(spark, _get_scratch_root(spark)) / f"tillfold-{label}-{uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def _write_and_reload(rows: DataFrame, folder: OwnFolder, **options: str) -> DataFrame:
    path = (folder / "rows").path
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage and return its path. It is deleted when the application exits."""
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Eagerly write the rows to Parquet and read them back to truncate lineage. `options` are passed to the writer.

    Unlike a cached DataFrame, the result survives executor loss, supports column pruning, and gives the
    planner accurate size statistics.
    """
    return _write_and_reload(
        rows, _create_temp_folder(rows.sparkSession, label), **options
    )


def materialize_by_task(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows with zstd compression, ensuring that no read task gets more rows than a write task had."""
    path = (_create_temp_folder(rows.sparkSession, label) / "rows").path
    rows.write.parquet(path, compression="zstd")
    return read_in_small_splits(
        rows.sparkSession, lambda spark: spark.read.schema(rows.schema).parquet(path), 1
    )


class WorkingTable:
    """Checkpoint storage for an iterative algorithm: each iteration's table replaces the previous one.

    When used as a context manager, it also deletes the final table on exit.
    """

    def __init__(self, label: str, **options: str):
        self._label = label
        self._options = options
        self._folder: OwnFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, which may depend on the previous table, and then delete the previous table."""
        folder = _create_temp_folder(rows.sparkSession, self._label)
        materialized = _write_and_reload(rows, folder, **self._options)
        self._release()
        self._folder = folder
        return materialized

    def _release(self) -> None:
        if self._folder:
            self._folder.remove()
            self._folder = None

    def __enter__(self) -> "WorkingTable":
        return self

    def __exit__(self, *_) -> None:
        self._release()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files on completion, rather than when the plan is garbage-collected.

    If a job's steps pass data through materialized tables, peak shuffle disk usage is then that of its largest step.
    The setting is session-wide, so concurrent queries also release their shuffle files and must reshuffle if rerun.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
