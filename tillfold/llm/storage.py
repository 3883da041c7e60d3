"""Direct file I/O from tasks, on a shared mount or any filesystem that PyArrow supports (HDFS, S3, GCS)."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from tillfold.sinks.files import Location
from tillfold.sinks.scratch import create_scratch_folder


def resolve_output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Return the fully qualified path of `folder`, which must be empty, or of a new scratch folder if none is given."""
    location = Location(spark, folder or create_scratch_folder(spark, label))
    if location.children():
        raise FileExistsError(f"{location.path} is not empty")
    return location.address()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(path)
    return filesystem.open_input_file(path)


def read_file(path: str) -> bytes:
    """Read the entire contents of a file."""
    with open_file(path) as file:
        return file.read()


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(path)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, path)


def write_file(path: str, content: bytes) -> None:
    """Write `content` to `path` using `create_file`."""
    with create_file(path) as file:
        file.write(content)


def read_shard(table_path: str, shard: int) -> pa.Table | None:
    """Read one partition of a Parquet table that Spark partitioned by `shard`. Returns None if it has no rows."""
    filesystem, folder = _resolve_filesystem(f"{table_path}/shard={shard}")
    if filesystem.get_file_info(folder).type != fs.FileType.NotFound:
        return pq.read_table(
            folder, filesystem=filesystem, partitioning=None, use_threads=False
        )
    if filesystem.get_file_info(folder.rpartition("/")[0]).type == fs.FileType.NotFound:
        raise FileNotFoundError(
            f"{table_path} must be on storage that every executor can reach"
        )
    return None
