"""Helpers for running vectorised Python in Spark tasks on Arrow slices of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import tillfold
from tillfold.functions import ColumnOrName, as_column
from tillfold.llm.arrays import lengths_to_offsets, find_runs
from tillfold.llm.storage import resolve_output_folder
from tillfold.sinks.files import Location

SLICE_BYTES = 4 << 20
# With this seed, XXH64 of a string matches Spark's `xxhash64`.
SPARK_HASH_SEED = 42

Columns = Sequence[pa.Array | np.ndarray | list]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts = WeakSet()


def _prepare_session(spark: SparkSession) -> None:
    """Configure the session for Python tasks and ship the library to the executors.

    Arrow batches are capped at twice `SLICE_BYTES` unless the user has set a limit, because an executor holds
    several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's sources to the executors once per SparkContext, so it need not be installed there."""
    package_dir = Path(tillfold.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{resolve_output_folder(spark, None, 'library')}/tillfold-{uuid4().hex}.zip"
    Location(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def sanitise_text(text: ColumnOrName = "text") -> Column:
    """Cast to a valid UTF-8 string and replace nulls with empty strings. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def numbered(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a unique `row` id column. Partitions are sorted first so that a retried task assigns the same ids."""
    return df.sortWithinPartitions(*sort_cols).withColumn(
        "row", F.monotonically_increasing_id()
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of total size about `limit`. A slice exceeds it by less than the size of its last row."""
    starts, _ = find_runs([lengths_to_offsets(sizes)[:-1] // limit])
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about `SLICE_BYTES` of the `text` column. Individual texts are never split."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[chunk]


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key, rows) for each run of consecutive rows in a batch that share the same integer key."""
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, length in zip(*find_runs([keys])):
            yield int(keys[start]), batch.slice(start, length)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if pa.types.is_struct(data_type):
        fields = list(data_type)
        children = [
            _to_arrow_array(child, field.type)
            for child, field in zip(values, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(children, fields=fields)
    return pa.array(values, data_type)


def map_binary_column(
    func: Callable[[pa.Array], object], return_type: str, column: Column
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a non-null string or binary column.

    `func` returns one array of `return_type`, or one array per field if that type is a struct.
    """
    _prepare_session(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(pc.binary_length(batch).to_numpy(), SLICE_BYTES):
                yield _to_arrow_array(func(batch[chunk]), arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into filters or call it once per field.
    return apply_to_slices.asNondeterministic()(column)


def map_text_column(
    func: Callable[[pa.StringArray], object], return_type: str, text: ColumnOrName
) -> Column:
    """Sanitise a text column and apply `func` to the full texts using `map_binary_column`."""
    return map_binary_column(
        lambda texts: func(texts.cast(pa.string())), return_type, sanitise_text(text)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield the columns of `schema` as arrays or lists."""
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_struct_array(_to_arrow_array(columns, row_type))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values, converting the batches in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, 256).columns]
            )
