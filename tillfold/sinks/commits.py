"""Numbered commit records that make a run's output visible atomically."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillfold.sinks.files import Location
from tillfold.sinks.outputs import write_table
from tillfold.sources.literals import create_empty_df

_SUFFIX = ".json"


@dataclass(frozen=True)
class CommitLog:
    """A directory of immutable JSON commit records, each written atomically."""

    folder: Location

    def numbers(self) -> list[int]:
        """Return all commit numbers in ascending order."""
        names = [child.name for child in self.folder.children()]
        return sorted(
            int(name.removesuffix(_SUFFIX)) for name in names if name.endswith(_SUFFIX)
        )

    def last(self) -> int:
        """Return the latest commit number, or 0 if the log is empty."""
        return max(self.numbers(), default=0)

    def read(self, number: int) -> dict:
        """Read the commit record with the given number."""
        return json.loads(self._file(number).read_text())

    def add(self, number: int, **record) -> None:
        """Write a commit record, including its `number`. Raises `OSError` if that number already exists."""
        temp_file = self.folder / "_draft"
        content = json.dumps(
            {"number": number, **record}, ensure_ascii=False, default=str
        )
        temp_file.write_bytes(content.encode(), replace=True)
        temp_file.move_to(self._file(number))

    def table(self, fields: str) -> DataFrame:
        """Return a DataFrame with one row per commit, containing `number` and the `fields` (a DDL string)."""
        spark = self.folder.spark
        schema = f"number int, {fields}"
        paths = [self._file(number).path for number in self.numbers()]
        return (
            spark.read.json(paths, schema, mode="FAILFAST")
            if paths
            else create_empty_df(spark, schema)
        )

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:06d}{_SUFFIX}"


class AppendOnlyRunTables:
    """Append-only tables. Each run adds a `run_no=<n>` partition to them, and one commit makes all of these visible.

    A failed run has no visible effect. The next run reuses its number and overwrites the uncommitted partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        self.commits = CommitLog(self._folder / "runs")

    def write(self, name: str, run_no: int, rows: DataFrame, **layout) -> DataFrame:
        """Write a run's partition of a table and read that partition back."""
        return write_table(
            rows, (self._folder / f"{name}/run_no={run_no}").path, **layout
        )

    def read(
        self, name: str, schema: StructType | str, through: int | None = None
    ) -> DataFrame:
        """Read all committed runs, or all runs up to and including `through`, with their `run_no` column."""
        spark = self._folder.spark
        table_dir = self._folder / name
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = StructType(list(fields)).add("run_no", "integer")
        through = self.commits.last() if through is None else through
        if not through or not table_dir.exists():
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .parquet(table_dir.path)
            .filter(F.col("run_no") <= through)
        )
