"""A merge-on-read table that lets a stream write only each batch's changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.sinks.commits import CommitLog
from tillfold.sinks.outputs import save
from tillfold.sinks.stored import StoredTable

MERGE_INTERVAL_BATCHES = 24

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class MergeOnReadTable:
    """A base `StoredTable` plus the `changes` from recent batches, which `read` merges in.

    Compaction rewrites whole partitions, so it runs once for many batches, after which the change folders are
    reused. `merge(stored, changes)` must be idempotent, and must only affect rows with the same day and shop
    as a change. Changes have the given `columns` (DDL) plus their `batch_id`.
    """

    def __init__(self, base_table: StoredTable, columns: str, merge: MergeFunction):
        self._stored, self._merge = base_table, merge
        self._schema = f"{columns}, batch_id bigint"
        self._changes = base_table.folder / "changes"
        self._merges = CommitLog(base_table.folder / "merges")

    def add(
        self,
        changes_df: DataFrame,
        batch_id: int,
        merge_every: int = MERGE_INTERVAL_BATCHES,
    ) -> None:
        """Write a batch's changes, overwriting any previous attempt. Compact every `merge_every` batches."""
        num_pending_batches = batch_id - self._merges.last()
        if num_pending_batches < 0:
            return
        is_merge_due = num_pending_batches + 1 >= merge_every
        slot = self._changes / f"slot={-1 if is_merge_due else num_pending_batches}"
        save(changes_df.withColumn("batch_id", F.lit(batch_id).cast("long")), slot.path)
        if is_merge_due:
            pending_df = self._pending()
            self._stored.rewrite_around(
                pending_df, lambda stored_df: self._merge(stored_df, pending_df)
            )
            # Each commit is numbered with the ID of the first unmerged batch.
            self._merges.add(batch_id + 1)

    def read(self) -> DataFrame:
        """Return the base table with all pending changes applied."""
        return self._merge(self._stored.read(), self._pending())

    def _pending(self) -> DataFrame:
        changes_df = self._stored.spark.read.schema(self._schema).parquet(
            *[self._changes.path] * self._changes.exists()
        )
        return changes_df.filter(F.col("batch_id") >= self._merges.last()).drop("slot")
