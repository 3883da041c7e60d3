"""Stream delivered Parquet files, with heartbeats to advance the watermark.

Spark emits a window, a session or an unmatched line only after later rows advance the watermark. When deliveries
pause or end, a heartbeat row advances the watermark instead and is then dropped.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import to_utc_instant
from tillfold.sources.literals import create_single_column_df

# Maximum delay between a sale and its load time for a row to count as on time.
MAX_DELAY_HOURS = 72
# Default tolerance for deliveries that arrive out of load-time order.
TOLERANCE_HOURS = 1


def stream_deliveries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the data rows and heartbeats under `path` as a stream, given the data schema as DDL.

    Each micro-batch reads all available files. Limiting files per trigger could let a delivery's later rows advance
    the watermark past its earlier ones. `origin` is a hash of the file path and row index, which distinguishes
    otherwise identical rows.
    """
    stream_df = spark.readStream.schema(f"{schema}, heartbeat boolean").parquet(
        path, recursiveFileLookup=True
    )
    return stream_df.withColumn(
        "origin", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def send_heartbeat(spark: SparkSession, path: str, loaded_through: datetime) -> None:
    """Write a heartbeat to `path`, signaling that all data loaded up to this wall-clock time has been delivered."""
    heartbeat_df = create_single_column_df(
        spark, "loaded_at timestamp_ntz", [loaded_through.isoformat()]
    )
    heartbeat_df.withColumn("heartbeat", F.lit(True)).write.parquet(path, mode="append")


def is_heartbeat(stream_df: DataFrame) -> Column:
    """Return a predicate that is true for heartbeat rows."""
    return (
        F.col("heartbeat").isNotNull()
        if "heartbeat" in stream_df.columns
        else F.lit(False)
    )


def drop_heartbeats(stream_df: DataFrame) -> DataFrame:
    """Filter out heartbeat rows and drop the `heartbeat` and `origin` columns."""
    return stream_df.filter(~is_heartbeat(stream_df)).drop("heartbeat", "origin")


def is_loaded_on_time(event_time_col: str, max_delay_hours: int) -> Column:
    """Return whether a row was loaded 0 to `max_delay_hours` hours after its event; false if either time is null."""
    delay = F.col("loaded_at") - F.col(event_time_col)
    return delay.between(
        F.make_dt_interval(), F.make_dt_interval(hours=F.lit(max_delay_hours))
    ).eqNullSafe(True)


def with_watermark(
    stream_df: DataFrame,
    time_col: str,
    delay_hours: int,
    keep: Column | None = None,
    output_col: str = "event_time",
) -> DataFrame:
    """Filter rows by `keep` and add the wall-clock `time_col` as the watermarked event-time column `output_col`.

    Heartbeats also advance the watermark and are then dropped.
    """
    is_heartbeat_row = is_heartbeat(stream_df)
    filtered_df = (
        stream_df if keep is None else stream_df.filter(keep | is_heartbeat_row)
    )
    timestamped_df = filtered_df.withColumn(
        output_col,
        to_utc_instant(
            F.when(is_heartbeat_row, F.col("loaded_at")).otherwise(F.col(time_col))
        ),
    )
    watermarked_df = timestamped_df.withWatermark(output_col, f"{delay_hours:d} hours")
    # The filter must reference the event time, or Spark would push it below the watermark and drop heartbeats too early.
    return watermarked_df.filter(
        ~F.col(output_col).eqNullSafe(F.when(is_heartbeat_row, F.col(output_col)))
    ).drop("heartbeat")
