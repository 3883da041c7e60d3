"""Capture of late rows behind the watermark, which Spark's stateful operators silently drop.

The input feeds two branches of the same query: one goes through the operator and the other bypasses it. The writer
compares the bypassed rows with the same watermark that the operator applied, and writes late ones to a side table.
"""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfold.sinks.files import Location
from tillfold.streaming.writers import (
    BatchTable,
    BatchWriter,
    Trigger,
    start_foreach_batch,
)

_RESULT = "result"


def start_with_late_row_capture(
    results_df: DataFrame,
    late_row_sources: Mapping[str, tuple[DataFrame, Column]],
    folder: str,
    write_results: BatchWriter,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `start_foreach_batch` on a stateful operator's output, passing non-empty batches to `write_results`.

    `late_row_sources` maps the name of a side table under `folder` to an input stream and a cutoff column: the time
    at which the operator stops accepting each row, such as the end of its window. A row is written to the side table
    if the watermark had reached its cutoff when it arrived, or if the cutoff is null.
    """

    def tag_stream(name: str, df: DataFrame, cutoff: Column) -> DataFrame:
        return df.select(F.lit(name), F.struct("*"), F.unix_micros(cutoff)).toDF(
            "kind", name, "closes"
        )

    streams = [
        tag_stream(_RESULT, results_df, F.lit(None)),
        *[tag_stream(name, *source) for name, source in late_row_sources.items()],
    ]

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = batch_df.filter(
            F.isnull("closes")
            | (F.col("closes") <= _read_applied_watermark(spark, folder, batch_id))
        )
        batch_df.persist()
        try:
            for (kind,) in batch_df.select("kind").distinct().collect():
                output_df = batch_df.filter(F.col("kind") == kind).select(f"{kind}.*")
                write = (
                    write_results
                    if kind == _RESULT
                    else BatchTable(spark, f"{folder}/{kind}", output_df.schema).add
                )
                write(output_df, batch_id)
        finally:
            batch_df.unpersist()

    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )
    return start_foreach_batch(combined_df, folder, route_batch, trigger, output_mode)


def _read_applied_watermark(spark: SparkSession, folder: str, batch_id: int) -> int:
    """Return a batch's late-event watermark in microseconds, read from the previous batch's offset log entry."""
    if not batch_id:
        return 0
    version, metadata_json, *_ = (
        Location(spark, f"{folder}/checkpoint/offsets/{batch_id - 1}")
        .read_text()
        .splitlines()
    )
    if version != "v1":
        raise RuntimeError(
            f"The watermark can only be read from an offset log of version v1, not {version}"
        )
    return 1000 * json.loads(metadata_json)["batchWatermarkMs"]
