"""Helpers for streaming queries with idempotent `foreachBatch` writes."""

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillfold.sinks.outputs import save
from tillfold.sinks.stored import StoredTable

# Keyword arguments for `DataStreamWriter.trigger`. The default processes all available data and stops, which suits
# scheduled runs; pass {"processingTime": "1 minute"} to keep a job running.
Trigger = Mapping[str, bool | str]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

BatchWriter = Callable[[DataFrame, int], None]


class BatchTable(StoredTable):
    """A table partitioned by `batch_id`, so a retried micro-batch overwrites its previous attempt."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        day_col: str | None = None,
    ):
        super().__init__(spark, folder, schema, day_col)
        self.schema = StructType([*self.schema, StructField("batch_id", LongType())])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        rows = rows.withColumn("batch_id", F.lit(batch_id)).select(*self.schema.names)
        if self.day_col:
            save(rows, self.path, (self.day_col, "batch_id"), keep_other_splits=True)
        else:
            save(rows.drop("batch_id"), f"{self.path}/batch_id={batch_id}")


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    store: BatchWriter,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `store`, which must be idempotent."""
    writer = stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.outputMode(output_mode).foreachBatch(store).start()


def computed_once(store: BatchWriter) -> BatchWriter:
    """Wrap a writer that reads an expensive batch several times so the batch is cached, and skipped if empty."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                store(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return write_cached_batch
