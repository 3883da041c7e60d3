"""Load XML files from storage into the DataFrame of files that the feed readers expect."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.xml import decode_xml
from tillfold.sinks.files import Location
from tillfold.sources.literals import create_empty_df

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters in file paths, because Spark treats every path as a glob."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def _delivery_columns() -> list[Column]:
    return [
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    ]


def _to_feed_files(files: DataFrame) -> DataFrame:
    return files.select(
        *_delivery_columns(),
        decode_xml("content").alias("xml_text"),
        F.col("length").alias("size_bytes"),
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but skips during the scan."""
    spark = files.sparkSession
    listed_uris = spark.createDataFrame(
        pa.table({"address": pa.array(files.inputFiles(), pa.string())})
    )
    skipped_uris = listed_uris.subtract(files.select(F.input_file_name()))
    # Safe to collect: this is a subset of the file listing that the driver already holds to plan the scan.
    locations = [Location(spark, unquote(uri)) for (uri,) in skipped_uris.collect()]
    rows = [
        (location.address(), location.modified_at(), 0, b"") for location in locations
    ]
    return (
        spark.createDataFrame(rows, _BINARY_FILE_SCHEMA)
        if rows
        else create_empty_df(spark, _BINARY_FILE_SCHEMA)
    )


def read_feed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one row per file under a directory or glob, including empty files. `file_id` hashes the path and mtime."""
    files = spark.read.format("binaryFile").load(pattern)
    return _to_feed_files(files.union(_find_empty_files(files)))


def list_feed_files(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """List feed files without reading them, with `path` and, unless empty, the `file_key` used by `sources.splits`."""
    files = spark.read.format("binaryFile").load(pattern)
    keyed_files = files.select(
        *_delivery_columns(),
        "path",
        F.xxhash64("_metadata.file_path").alias("file_key"),
    )
    return keyed_files.unionByName(
        _find_empty_files(files).select(*_delivery_columns(), "path"),
        allowMissingColumns=True,
    )


def stream_feed_files(
    spark: SparkSession, pattern: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the rows of `read_feed_files` as files arrive, skipping empty files, which contain no purchases."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_feed_files(
        reader.option("maxFilesPerTrigger", files_per_batch).load(pattern)
    )
