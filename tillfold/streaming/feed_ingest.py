"""Exactly-once streaming ingestion of receipt XML files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfold.sources import schemas
from tillfold.sources.feeds import read_receipt_lines
from tillfold.sources.layouts import RECEIPTS, FeedLayout
from tillfold.sources.literals import create_empty_df
from tillfold.streaming.deliveries import drop_heartbeats
from tillfold.streaming.writers import (
    AVAILABLE_NOW,
    BatchTable,
    Trigger,
    computed_once,
    start_foreach_batch,
)


def start_feed_ingest(
    files: DataFrame,
    folder: str,
    layout: FeedLayout = RECEIPTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Parse the files, appending typed lines to `lines` and malformed purchases to `damaged_purchases`.

    Files are deduplicated by name and content, however late a duplicate arrives. This keeps each file's
    name and digest in state indefinitely, but never its content.
    """
    hashed_df = drop_heartbeats(files).withColumn(
        "digest", F.unhex(F.sha2("xml_text", 256))
    )
    parse_result = read_receipt_lines(
        hashed_df.dropDuplicates(["file_name", "digest"]), layout
    )

    @computed_once
    def write_batch(outcomes_df: DataFrame, batch_id: int) -> None:
        batch_result = replace(parse_result, outcomes=outcomes_df)
        for table_name, df in (
            ("lines", batch_result.accepted),
            ("damaged_purchases", batch_result.rejected),
        ):
            BatchTable(df.sparkSession, f"{folder}/{table_name}", df.schema).add(
                df, batch_id
            )

    return start_foreach_batch(parse_result.outcomes, folder, write_batch, trigger)


def read_ingested_lines(
    spark: SparkSession, folder: str, layout: FeedLayout = RECEIPTS
) -> DataFrame:
    """Return the lines ingested so far."""
    schema = read_receipt_lines(
        create_empty_df(spark, schemas.FEED_FILES), layout
    ).accepted.schema
    return BatchTable(spark, f"{folder}/lines", schema).read()
