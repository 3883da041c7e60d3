"""Operators on date intervals, given by inclusive `first_day` and `last_day` columns.

Each key's periods are aggregated to one row per start date before any window or array is applied. The work per
key is therefore bounded by the number of calendar days, regardless of the number or length of its periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.operators.joins import join_null_safe


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping, nested and adjacent periods into contiguous intervals (gaps and islands).

    Each interval has `first_day`, `last_day`, the number of `periods` merged, and `rest_days`: the days strictly
    between it and the key's previous interval, or null for the first.
    """
    starts = periods.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day"), F.count("*").alias("periods")
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff("first_day", prev_max_end) - 1
    return (
        starts.withColumn("rest_days", F.when(gap_days > 0, gap_days))
        .withColumn("spell_no", F.count("rest_days").over(window))
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("periods").alias("periods"),
            F.max("rest_days").alias("rest_days"),
        )
        .drop("spell_no")
    )


def find_overlapping_periods(
    periods: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each key's overlapping period pairs, as `id_a` < `id_b` with the first and last day of the overlap.

    Two periods overlap if and only if one is active on the other's start date. An equi-join on that date
    produces only overlapping pairs, which avoids comparing all periods of a key with each other.
    """
    start_days = periods.groupBy(*keys).agg(
        F.collect_set("first_day").alias("start_days")
    )
    starts_within = F.filter(
        "start_days", lambda day: day.between(F.col("first_day"), F.col("last_day"))
    )
    active_periods = join_null_safe(periods, start_days, keys).select(
        *keys,
        F.struct("first_day", id_col).alias("running"),
        F.col("last_day").alias("running_until"),
        F.explode(starts_within).alias("first_day"),
    )
    return (
        join_null_safe(active_periods, periods, (*keys, "first_day"))
        .filter(F.col("running") < F.struct("first_day", id_col))
        .select(
            *keys,
            F.least(F.col("running")[id_col], id_col).alias("id_a"),
            F.greatest(F.col("running")[id_col], id_col).alias("id_b"),
            "first_day",
            F.least("running_until", "last_day").alias("last_day"),
        )
    )


def daily_counts(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the active `periods` per key and `day`. Days with none are omitted.

    Uses a cumulative sum over start and end events, so a long period costs no more to count than a short one.
    """
    events = F.stack(
        F.lit(2), "first_day", F.lit(1), F.date_add("last_day", 1), F.lit(-1)
    )
    deltas = periods.select(*keys, events.alias("day", "change")).groupBy(*keys, "day")
    window = Window.partitionBy(*keys).orderBy("day")
    active_counts = deltas.agg(F.sum("change").alias("change")).withColumns(
        {
            "periods": F.sum("change").over(window),
            "until": F.date_sub(F.lead("day").over(window), 1),
        }
    )
    return active_counts.filter(F.col("periods") > 0).select(
        *keys, F.explode(F.sequence("day", "until")).alias("day"), "periods"
    )
