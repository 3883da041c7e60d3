"""Sales and discounts per shop and clock hour, with late lines written to a side table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfold.functions.dates import to_utc_instant, extract_date, hour_start
from tillfold.functions.numbers import sum_money
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import first_per_group
from tillfold.sinks.stored import StoredTable
from tillfold.streaming.deliveries import (
    MAX_DELAY_HOURS,
    TOLERANCE_HOURS,
    is_loaded_on_time,
    with_watermark,
    drop_heartbeats,
)
from tillfold.streaming.merging import MERGE_INTERVAL_BATCHES, MergeOnReadTable
from tillfold.streaming.stragglers import start_with_late_row_capture
from tillfold.streaming.writers import AVAILABLE_NOW, Trigger

_SHOP_HOUR_KEY = ("shop", "window_start")
_HOURLY_SALES_SCHEMA = """
    day date, shop bigint, window_start timestamp_ntz, line_rows bigint, sales decimal(28,2), discount decimal(28,2)
"""


def start_hourly_sales(
    lines: DataFrame,
    folder: str,
    max_delay_hours: int = MAX_DELAY_HOURS,
    tolerance_hours: int = TOLERANCE_HOURS,
    trigger: Trigger = AVAILABLE_NOW,
    merge_every: int = MERGE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Aggregate the lines loaded on time by shop and hour, and append all other lines to `set_aside`.

    Lateness is based on each row's own timestamps, so it does not depend on batching. A window is updated until no
    line can be on time for it, and is then evicted from state. Lines must therefore arrive in `loaded_at` order, within
    `tolerance_hours`; those that arrive after their window is evicted also go to `set_aside`. Each batch writes only
    the windows it updates, and every `merge_every` batches these are merged into their day partitions.
    """
    is_on_time = is_loaded_on_time("date_commit", max_delay_hours)
    hourly_df = (
        with_watermark(
            lines, "date_commit", max_delay_hours + tolerance_hours, keep=is_on_time
        )
        .groupBy(
            "shop",
            F.window("event_time", "1 hour"),
            hour_start("date_commit").alias("window_start"),
        )
        .agg(
            F.count("*").alias("line_rows"),
            sum_money("line_amount").alias("sales"),
            sum_money("line_discount").alias("discount"),
        )
        .drop("window")
    )

    def write_batch(revised: DataFrame, batch_id: int) -> None:
        dated_df = revised.withColumn("day", extract_date("window_start"))
        _hourly_sales_table(revised.sparkSession, folder).add(
            dated_df, batch_id, merge_every
        )

    window_end = to_utc_instant(
        hour_start("date_commit") + F.make_dt_interval(hours=F.lit(1))
    )
    late_row_sources = {
        "set_aside": (drop_heartbeats(lines), F.when(is_on_time, window_end))
    }
    return start_with_late_row_capture(
        hourly_df, late_row_sources, folder, write_batch, trigger, output_mode="update"
    )


def read_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly totals so far, including windows that are still open."""
    return _hourly_sales_table(spark, folder).read().drop("day")


def _upsert_hourly_sales(stored: DataFrame, revised: DataFrame) -> DataFrame:
    latest_df = first_per_group(revised, _SHOP_HOUR_KEY, [F.desc("batch_id")]).select(
        *stored.columns
    )
    return join_null_safe(
        stored, revised.select(*_SHOP_HOUR_KEY), _SHOP_HOUR_KEY, "left_anti"
    ).union(latest_df)


def _hourly_sales_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        StoredTable(spark, f"{folder}/hours", _HOURLY_SALES_SCHEMA, day_col="day"),
        _HOURLY_SALES_SCHEMA,
        _upsert_hourly_sales,
    )
