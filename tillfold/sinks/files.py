"""A thin wrapper around the Hadoop FileSystem API, so the writers work on any Hadoop-compatible storage."""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path on the cluster's storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _call(self, method: str, *args):
        file_system = self._hadoop_path.getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
        return getattr(file_system, method)(self._hadoop_path, *args)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def address(self) -> str:
        """Return the fully qualified URI, which Spark and other readers resolve to the same location."""
        return self._call("makeQualified").toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._call("exists")

    def children(self) -> list["Location"]:
        """List the entries of this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._call("listStatus")
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [self / path.rpartition("/")[2] for path in listing.split("\0") if path]

    def modified_at(self) -> datetime:
        """Return the file's last modification time in UTC."""
        return datetime.fromtimestamp(
            self._call("getFileStatus").getModificationTime() / 1000, timezone.utc
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._call("getContentSummary").getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._call("open")
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes, replace: bool = False) -> None:
        """Write a small file. Fails if the file already exists, unless `replace` is set."""
        stream = self._call("create", replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty marker file."""
        self._call("createNewFile")

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._call("mkdirs")

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`. The target must not exist, but its parent directory must."""
        if target.exists() or not self._call("rename", target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")


class OwnFolder(Location):
    """A directory created by this run. The library never deletes any other path."""

    @classmethod
    def create(cls, location: Location) -> "OwnFolder":
        """Create the directory. Raises `FileExistsError` if it already exists."""
        if location.exists():
            raise FileExistsError(location.path)
        location.make_folder()
        return cls(location.spark, location.path)

    def remove(self, marker: str | None = None) -> None:
        """Delete the directory, `marker` file first, so that a partially deleted directory never looks complete."""
        if marker:
            (self / marker)._call("delete", False)
        self._call("delete", True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the Spark application exits."""
        self._call("deleteOnExit")
