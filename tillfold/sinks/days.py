"""Day-partitioned tables that support hard deletes, as required for compaction and data erasure."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillfold.functions.dates import is_on_days
from tillfold.sinks.commits import CommitLog
from tillfold.sinks.files import Location, OwnFolder
from tillfold.sinks.outputs import save
from tillfold.sinks.stored import NULL_PARTITION_VALUE, collect_distinct_days
from tillfold.sources.literals import create_empty_df

SMALL_FILE_BYTES = 8 * 2**20

# Name prefixes of the staging directories created by Spark's writers.
_STAGING_FOLDERS = (".spark-staging", "_temporary")
# The data has long retention and is rewritten in bulk, which justifies a stronger codec than Spark's default.
_CODEC = "zstd"


class DayPartitionedTable:
    """A single-writer Parquet table in `<folder>/rows`, partitioned by `day_col`.

    Unlike `StoredTable`, it does not retain replaced files. A rewrite stages its new rows in `<folder>/staged` and
    commits, after which `read` serves those days from staging. Only then are the partitions overwritten and the
    staged copy deleted. If a rewrite is interrupted, `read` returns either all old or all new rows, and the next
    write completes the rewrite if it was committed.

    Attributes:
        rewrites: Log of committed rewrites, each with its `days` and the metadata passed to `rewrite`.
    """

    def __init__(self, spark: SparkSession, folder: str, day_col: str):
        self.spark = spark
        self.day_col = day_col
        root = Location(spark, folder)
        self._rows = root / "rows"
        self._staged = root / "staged"
        self._schemas = CommitLog(root / "schemas")
        self._finished = CommitLog(root / "finished")
        self.rewrites = CommitLog(root / "rewrites")

    def exists(self) -> bool:
        """Return whether any DataFrame, even an empty one, has been appended."""
        return bool(self._schemas.last())

    @property
    def schema(self) -> StructType:
        """The merged schema of all appends."""
        if not (version := self._schemas.last()):
            raise FileNotFoundError(f"Nothing has been stored in {self._rows.path}")
        return StructType.fromJson(self._schemas.read(version)["schema"])

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files, evolving the schema. Columns missing from an append are read as null."""
        self._finish()
        stored_schema = self.schema if self.exists() else StructType()
        stored_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        if mismatched_cols := [
            name
            for name, dtype in rows.dtypes
            if stored_types.get(name, dtype) != dtype
        ]:
            raise TypeError(
                f"{', '.join(mismatched_cols)} must have the type stored in {self._rows.path}"
            )
        if new_fields := [
            field
            for field in rows.schema.toNullable()
            if field.name not in stored_schema.names
        ]:
            self._schemas.add(
                self._schemas.last() + 1,
                schema=StructType([*stored_schema, *new_fields]).jsonValue(),
            )
        rows.hint("rebalance", self.day_col).write.parquet(
            self._rows.path, "append", [self.day_col], _CODEC
        )

    def read(self) -> DataFrame:
        """Read all rows. Filters on the day column benefit from partition pruning."""
        rows = self._scan(self._rows)
        if pending_days := self._unfinished_days():
            rows = rows.filter(
                ~F.coalesce(is_on_days(self.day_col, pending_days), F.lit(False))
            )
            rows = rows.union(self._scan(self._staged))
        return rows.select(*self.schema.names)

    def days(self) -> set[date | None]:
        """Return the distinct days that have rows."""
        return collect_distinct_days(self.read(), self.day_col)

    def fragmented_days(self) -> set[date | None]:
        """Return the days with more than one small file, using file metadata only."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self._rows.path] * self._rows.exists())
        day = (
            F.regexp_extract("path", "=([^/]*)/[^/]*$", 1)
            .try_cast("date")
            .alias(self.day_col)
        )
        small_file_counts = (
            files.filter(F.col("length") < SMALL_FILE_BYTES).groupBy(day).count()
        )
        return collect_distinct_days(
            small_file_counts.filter(F.col("count") > 1), self.day_col
        )

    def abandoned_folders(self) -> list[str]:
        """List orphaned staging directories left in the table by killed Spark jobs. Readers ignore them."""
        return [
            child.path
            for child in self._rows.children()
            if child.name.startswith(_STAGING_FOLDERS)
        ]

    def rewrite(
        self,
        days: Collection[date | None],
        transform: Callable[[DataFrame], DataFrame],
        **metadata,
    ) -> None:
        """Overwrite only the partitions for `days` with `transform(rows)`, which must not change any row's day.

        Days from an interrupted rewrite are also included, so `transform` must be valid for any day.
        """
        days = {*days, *self._finish()}
        if days:
            transformed = transform(self.read().filter(is_on_days(self.day_col, days)))
            save(transformed, self._staged.path, [self.day_col], compression=_CODEC)
        self.rewrites.add(
            self.rewrites.last() + 1, days=sorted(days, key=str), **metadata
        )
        self._finish()
        if days:
            OwnFolder(self.spark, self._staged.path).remove()

    def _scan(self, root: Location) -> DataFrame:
        schema = StructType(
            sorted(self.schema, key=lambda field: field.name == self.day_col)
        )
        return self.spark.read.schema(schema).parquet(*[root.path] * root.exists())

    def _unfinished_days(self) -> list[date | None]:
        last_rewrite = self.rewrites.last()
        days = (
            self.rewrites.read(last_rewrite)["days"]
            if last_rewrite > self._finished.last()
            else []
        )
        return [day and date.fromisoformat(day) for day in days]

    def _finish(self) -> list[date | None]:
        """Apply any pending committed rewrite by overwriting its partitions from staging, and return its days."""
        if days := self._unfinished_days():
            staged = self._scan(self._staged)
            save(
                staged,
                self._rows.path,
                [self.day_col],
                keep_other_splits=True,
                clustered=True,
                compression=_CODEC,
            )
            staged_partitions = {child.name for child in self._staged.children()}
            # Dynamic overwrite skips partitions with no remaining rows, so overwrite those with an empty table.
            for partition in {
                f"{self.day_col}={day or NULL_PARTITION_VALUE}" for day in days
            } - staged_partitions:
                save(
                    create_empty_df(self.spark, staged.drop(self.day_col).schema),
                    (self._rows / partition).path,
                )
            self._finished.add(self.rewrites.last())
        return days
