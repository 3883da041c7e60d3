"""Persistent Parquet tables that support appends and upserts from a single writer at a time."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillfold.functions.dates import is_on_days
from tillfold.functions.numbers import key_hash
from tillfold.operators.joins import join_null_safe
from tillfold.operators.partitioning import read_in_small_splits
from tillfold.sinks.commits import CommitLog
from tillfold.sinks.files import Location, OwnFolder
from tillfold.sinks.outputs import save
from tillfold.sources.literals import create_empty_df

# Default number of shop buckets per day for a new lines or totals table. The session config can override it.
SHOP_BUCKETS = 4
SHOP_BUCKETS_SETTING = "spark.tillfold.shopBuckets"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

TableTransform = Callable[[DataFrame], DataFrame]

_BUCKET_COL = "shop_bucket"
_SEEDED = "_SEEDED"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_MAX_CONCURRENT_RENAMES = 8
# Maximum number of group keys to broadcast directly when replacing groups.
_MAX_BROADCAST_GROUPS = 2**17
# Larger key sets are hashed into this many buckets to bound the broadcast size.
_MARKS = 2**22
_MAX_FILES_PER_PART = 8
_FILES_PER_TASK = 32


def collect_distinct_days(df: DataFrame, day_col: str) -> set[date | None]:
    """Collect the distinct days, including None. Dates have low cardinality, so the result is small."""
    return {day for (day,) in df.select(day_col).distinct().collect()}


class StoredTable:
    """A plain Parquet table in `<folder>/rows`, optionally partitioned by `day_col` and into `shop_buckets`.

    An update that depends on existing rows writes the affected partitions once, to `<folder>/staged`, and then
    moves them into place. If that is interrupted, the next update first moves the remaining ones. Replaced
    partitions are kept in `<folder>/superseded`, which is never read and may be expired by a retention policy.
    An unpartitioned table is assumed to be small and is overwritten from the staged copy. The bucket count is fixed
    when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        day_col: str | None = None,
        shop_buckets: int = 0,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day_col = day_col
        self._default_buckets = shop_buckets
        self.folder = Location(spark, folder)
        self._rows = self.folder / "rows"
        self._staged = self.folder / "staged"
        self._splits = [day_col, _BUCKET_COL][
            : bool(day_col) + bool(day_col and shop_buckets)
        ]
        self.path = self._rows.path

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only `days` without listing other partitions. A new table reads as empty."""
        return self._read(
            self._rows, None if days is None else [(day,) for day in days]
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that cover the days and shops in `df`."""
        return self._read(self._rows, self._parts_of(df))

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows, unless the table has already been seeded."""
        if not (self.folder / _SEEDED).exists():
            self.overwrite(df)
            (self.folder / _SEEDED).touch()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which must not read from this table."""
        self._save(self._laid_out(df), self._rows)

    def append(self, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        df.select(*self.schema.names).write.parquet(self.path, mode="append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table yet, so that reruns are idempotent."""
        self.append(join_null_safe(df, self.read().select(*keys), keys, "left_anti"))

    def put(self, df: DataFrame) -> None:
        """Overwrite the partitions in `df`, or all of an unpartitioned table. `df` must not read from this table."""
        self._save(self._laid_out(df), self._rows, keep_other_splits=True)

    def rewrite(
        self,
        transform: TableTransform,
        days: Collection[date | None] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Apply `transform` to the table, or only to `days`, and publish the result unless `check` raises on it."""
        self._rewrite(
            transform, None if days is None else [(day,) for day in days], check
        )

    def rewrite_around(self, df: DataFrame, transform: TableTransform) -> None:
        """Rewrite only the partitions that cover the days and shops in `df`. The output must stay within them."""
        if partitions := self._parts_of(df):
            self._rewrite(transform, partitions)

    def replace_groups(self, group_keys: DataFrame, new_rows: DataFrame) -> None:
        """Upsert by group: delete the rows that match `group_keys` on all its columns and insert `new_rows`.

        Existing rows that cannot match are copied without a shuffle, and the rest are written to separate files. Once
        the partitions have accumulated too many files, they are compacted. Only keys of days already in the table
        can match, and as long as those keys are few enough to broadcast, the existing rows are scanned only once.
        """
        if not (group_counts := self._groups_per_part(group_keys)):
            return
        self._finish_stopped_change()
        existing = read_in_small_splits(
            self.spark,
            lambda spark: self._read(self._rows, group_counts, spark),
            _FILES_PER_TASK,
        )

        def upsert_into(target: DataFrame) -> DataFrame:
            exceeds_broadcast_limit = sum(group_counts.values()) > _MAX_BROADCAST_GROUPS
            unmatched = join_null_safe(
                target,
                group_keys.hint("merge") if exceeds_broadcast_limit else group_keys,
                group_keys.columns,
                "left_anti",
            )
            return self._laid_out(unmatched.unionByName(self._conformed(new_rows)))

        if not (
            self.day_col
            and 0 < len(existing.inputFiles()) < _MAX_FILES_PER_PART * len(group_counts)
        ):
            self._replace(upsert_into(existing), group_counts)
            return
        existing_days = {
            day
            for day in {partition[0] for partition in group_counts}
            if self._part_folder(self._rows, (day,)).exists()
        }
        if (
            sum(
                count
                for partition, count in group_counts.items()
                if partition[0] in existing_days
            )
            <= _MAX_BROADCAST_GROUPS
        ):
            candidate_keys = F.broadcast(
                group_keys.filter(is_on_days(self.day_col, existing_days))
            )
            unchanged = join_null_safe(
                existing, candidate_keys, group_keys.columns, "left_anti"
            )
            changed = self._laid_out(new_rows)
        else:
            possible_matches, unchanged = self._sifted(existing, group_keys)
            changed = upsert_into(possible_matches)
        self._replace(
            self._laid_out(unchanged).unionByName(
                changed.hint("rebalance", *self._splits)
            ),
            group_counts,
            clustered=True,
        )

    def _sifted(self, existing: DataFrame, group_keys: DataFrame) -> list[DataFrame]:
        """Split `existing` into possible matches by key hash, and the rest. Keys of new days or shops match nothing."""
        pruning_cols = [
            name for name in (self.day_col, "shop") if name in group_keys.columns
        ]
        candidate_keys = join_null_safe(
            group_keys,
            existing.select(*pruning_cols).distinct(),
            pruning_cols,
            "left_semi",
        )
        key_cols = [
            F.col(name).try_cast(self.schema[name].dataType)
            for name in group_keys.columns
        ]
        hash_bucket = F.pmod(key_hash(*key_cols), F.lit(_MARKS))
        candidate_buckets = F.broadcast(
            candidate_keys.select(hash_bucket.alias("_mark")).distinct()
        )
        return [
            existing.join(candidate_buckets, hash_bucket == F.col("_mark"), how)
            for how in ("left_semi", "left_anti")
        ]

    def _save(
        self,
        df: DataFrame,
        root: Location,
        keep_other_splits: bool = False,
        clustered: bool = False,
    ) -> None:
        save(
            df, root.path, self._splits, (), keep_other_splits, None, clustered, "zstd"
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, filling missing array columns with empty arrays."""
        array_fields = [
            field for field in self.schema if isinstance(field.dataType, ArrayType)
        ]
        missing_cols = {
            field.name: F.array().cast(field.dataType)
            for field in array_fields
            if field.name not in df.columns
        }
        return df.withColumns(missing_cols).select(*self.schema.names)

    @cached_property
    def _shop_buckets(self) -> int:
        layout_log = CommitLog(self.folder / "layout")
        if not layout_log.last():
            configured_buckets = (
                None
                if self._rows.exists()
                else self.spark.conf.get(SHOP_BUCKETS_SETTING, None)
            )
            layout_log.add(
                1, shop_buckets=int(configured_buckets or self._default_buckets)
            )
        return layout_log.read(1)["shop_buckets"]

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self._default_buckets:
            return df
        return df.withColumn(
            _BUCKET_COL, F.pmod(F.coalesce("shop", F.lit(0)), F.lit(self._shop_buckets))
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._with_bucket(self._conformed(df))

    def _parts_of(self, df: DataFrame) -> list[tuple]:
        """Collect the distinct partition values of `df`. The result is bounded by days times buckets."""
        return self._with_bucket(df).select(*self._splits).distinct().collect()

    def _groups_per_part(self, group_keys: DataFrame) -> dict[tuple, int]:
        """Count the group keys in each partition, omitting partitions that have none."""
        counts = self._with_bucket(group_keys).groupBy(*self._splits).count().collect()
        return {tuple(partition): count for *partition, count in counts if count}

    def _part_folder(self, root: Location, partition: tuple) -> Location:
        dir_names = [
            f"{col_name}={NULL_PARTITION_VALUE if value is None else value}"
            for col_name, value in zip(self._splits, partition)
        ]
        return root / "/".join(dir_names)

    def _read(
        self,
        root: Location,
        partitions: Collection[tuple] | None,
        spark: SparkSession | None = None,
    ) -> DataFrame:
        spark = spark or self.spark
        locations = (
            [root]
            if partitions is None
            else [self._part_folder(root, partition) for partition in partitions]
        )
        paths = [location.path for location in locations if location.exists()]
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", root.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _rewrite(
        self,
        transform: TableTransform,
        partitions: Collection[tuple] | None,
        check: Callable | None = None,
    ) -> None:
        self._finish_stopped_change()
        self._replace(
            self._laid_out(transform(self._read(self._rows, partitions))),
            partitions,
            check,
        )

    def _replace(
        self,
        df: DataFrame,
        partitions: Collection[tuple] | None,
        check: Callable | None = None,
        clustered: bool = False,
    ) -> None:
        # Record the partition depth in the directory name for publishing and recovery; 0 means the whole table.
        depth = 0 if partitions is None else max(map(len, partitions), default=1)
        staging_dir = OwnFolder.create(self._staged / f"{depth}-{uuid4().hex}")
        self._save(df, staging_dir / "rows", clustered=clustered)
        if check:
            check(self._read(staging_dir / "rows", None))
        # Stage an empty directory for any partition left without rows, so that it is replaced too.
        for partition in partitions or ():
            self._part_folder(staging_dir / "rows", partition).make_folder()
        (staging_dir / _READY).touch()
        self._publish(staging_dir)
        staging_dir.remove(marker=_READY)

    def _publish(self, staging_dir: Location) -> None:
        depth = int(staging_dir.name.partition("-")[0])
        if not depth:
            self.overwrite(self._read(staging_dir / "rows", None))
            return
        roots = (
            staging_dir / "rows",
            self._rows,
            self.folder / "superseded" / staging_dir.name,
        )
        for root in roots:
            root.make_folder()
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda day_dir: _promote_staged_folder(
                        *[root / day_dir for root in roots], depth - 1
                    ),
                    _list_partition_dirs(roots[0]),
                )
            )

    def _finish_stopped_change(self) -> None:
        for staging_dir in self._staged.children():
            if (staging_dir / _READY).exists() and not (
                staging_dir / _PUBLISHED
            ).exists():
                self._publish(staging_dir)
                (staging_dir / _PUBLISHED).touch()


def _list_partition_dirs(folder: Location) -> list[str]:
    return [child.name for child in folder.children() if "=" in child.name]


def _promote_staged_folder(
    staged: Location, current: Location, superseded: Location, depth: int
) -> None:
    """Move a staged directory, or those `depth` levels below it, into place. Safe to retry after any interruption."""
    if depth:
        current.make_folder()
        superseded.make_folder()
        for name in _list_partition_dirs(staged):
            _promote_staged_folder(
                staged / name, current / name, superseded / name, depth - 1
            )
        return
    if current.exists():
        current.move_to(superseded)
    staged.move_to(current)
