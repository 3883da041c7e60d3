"""Partitioning and batch size controls for workloads that are expensive relative to their input size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ARROW_BATCH_BYTES = 8 * 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_SPLIT_BYTES = 16 * 2**20

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_of_at_least(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily raise the initial number of shuffle partitions to `partitions`, if it is currently lower.

    Unlike `repartition`, this lets adaptive query execution coalesce small partitions and split skewed ones.
    The setting is session-wide, so it also applies to concurrent queries. It does not affect results.
    """
    previous = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    if partitions <= int(previous or spark.conf.get("spark.sql.shuffle.partitions")):
        yield
        return
    spark.conf.set(_INITIAL_PARTITIONS_SETTING, partitions)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_INITIAL_PARTITIONS_SETTING)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, previous)


def has_few_files(df: DataFrame) -> bool:
    """Return whether `df` is a batch read of fewer files than there are cores."""
    return not df.isStreaming and 0 < len(df.inputFiles()) < _default_parallelism(df)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition `df` evenly across all cores."""
    return df.repartition(_default_parallelism(df))


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has few input files. With many files it is already read in parallel and needs no shuffle."""
    return repartition_evenly(df) if has_few_files(df) else df


def read_in_small_splits(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    files_per_task: int,
) -> DataFrame:
    """Call `read_fn` with a separate session that limits input splits to `SMALL_SPLIT_BYTES`.

    Spark sizes splits by compressed bytes, so highly compressed files can give a task too many rows to sort in memory.
    The split size comes from the session that opened the files, so other tables in `spark` are unaffected.
    """
    read_session = spark.newSession()
    view_name = f"tillfold_{uuid4().hex}"
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        # A session also lists static configs that were supplied too late to take effect. Those cannot be set.
        with suppress(AnalysisException):
            read_session.conf.set(key, value)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_SPLIT_BYTES)
    read_session.conf.set(
        "spark.sql.files.openCostInBytes", SMALL_SPLIT_BYTES // files_per_task
    )
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to `ARROW_BATCH_BYTES`, unless a size is already configured.

    A worker holds several copies of each batch outside the executor heap. A string over the limit is still sent whole.
    The setting is not restored, because Spark only reads it when a plan is executed.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
