"""Streaming alerts, emitted once for each threshold that a promotion's cumulative spend reaches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfold.analytics.promotions import is_promotion
from tillfold.domain import MONEY_TOTAL
from tillfold.functions.dates import to_utc_instant
from tillfold.functions.numbers import sum_money, coalesce_zero
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import first_per_group
from tillfold.sinks.stored import StoredTable
from tillfold.streaming.deliveries import (
    TOLERANCE_HOURS,
    with_watermark,
    drop_heartbeats,
)
from tillfold.streaming.stragglers import start_with_late_row_capture
from tillfold.streaming.writers import AVAILABLE_NOW, BatchTable, Trigger

SPEND_LEVELS = (1_000, 10_000, 100_000)
_ALERTS_SCHEMA = "promo_code string, spend_level bigint, reached_at timestamp_ntz, spend decimal(28,2)"
_BALANCES_SCHEMA = (
    "promo_code string, spend decimal(28,2), peak decimal(28,2), batch_id bigint"
)


def start_spend_alerts(
    discounts: DataFrame,
    folder: str,
    levels: Sequence[int] = SPEND_LEVELS,
    tolerance_hours: int = TOLERANCE_HOURS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append an alert the first time a promo code's spend reaches each level. Refunds do not reset an alert.

    Discounts are summed per code and load time, and each sum is emitted only once the stream has advanced
    `tolerance_hours` past that time. Its rows are therefore counted together regardless of batching, and a hot key
    adds only one row per load to the running total. Rows that arrive after their sum is emitted go to `too_late`.
    """
    load_totals_df = (
        with_watermark(discounts, "loaded_at", tolerance_hours, keep=is_promotion())
        .groupBy("promo_code", "event_time", "loaded_at")
        .agg(sum_money("discount_amount").alias("amount"))
        .drop("event_time")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession

        def write_alerts_and_update_balances(balances: DataFrame) -> DataFrame:
            previous_balances = balances.filter(F.col("batch_id") < batch_id)
            opening_balances = first_per_group(
                previous_balances, ["promo_code"], [F.desc("batch_id")]
            )
            running_spend_df = _compute_running_spend(batch_df, opening_balances)
            _alerts_table(spark, folder).add(
                _find_first_threshold_crossings(running_spend_df, levels), batch_id
            )
            closing_balances = running_spend_df.groupBy("promo_code").agg(
                F.max_by("spend", "loaded_at").alias("spend"),
                F.max(F.greatest("spend", "peak")).alias("peak"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
            # Keep the opening balances for one more batch, in case this one is retried.
            return opening_balances.unionByName(closing_balances)

        StoredTable(spark, f"{folder}/balances", _BALANCES_SCHEMA).rewrite(
            write_alerts_and_update_balances
        )

    late_row_sources = {
        "too_late": (
            drop_heartbeats(discounts).filter(is_promotion()),
            to_utc_instant("loaded_at"),
        )
    }
    return start_with_late_row_capture(
        load_totals_df, late_row_sources, folder, write_batch, trigger
    )


def read_spend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts emitted so far."""
    return _alerts_table(spark, folder).read().drop("batch_id")


def _compute_running_spend(
    load_totals_df: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Return each code's cumulative `spend` after each load, along with its `peak` from earlier batches."""
    running_total = F.sum("amount").over(
        Window.partitionBy("promo_code").orderBy("loaded_at")
    )
    spend = (coalesce_zero("spend") + running_total).cast(MONEY_TOTAL)
    return join_null_safe(
        load_totals_df, opening_balances, ["promo_code"], "left"
    ).withColumn("spend", spend)


def _find_first_threshold_crossings(
    running_spend_df: DataFrame, levels: Sequence[int]
) -> DataFrame:
    return (
        running_spend_df.withColumn(
            "spend_level", F.explode(F.lit(list(levels)).cast("array<bigint>"))
        )
        .filter("spend >= spend_level AND (peak IS NULL OR peak < spend_level)")
        .groupBy("promo_code", "spend_level")
        .agg(
            F.min("loaded_at").alias("reached_at"),
            F.min_by("spend", "loaded_at").alias("spend"),
        )
    )


def _alerts_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/alerts", _ALERTS_SCHEMA)
