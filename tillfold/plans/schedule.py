"""Schedule of planned promotions: active periods, items, daily counts and overlaps."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import extract_date
from tillfold.functions.numbers import sum_if
from tillfold.operators.intervals import (
    daily_counts,
    merge_periods,
    find_overlapping_periods,
)
from tillfold.operators.joins import join_null_safe


def journal_periods(journal: DataFrame) -> DataFrame:
    """Return each journal's earliest start (`first_day`) and latest end (`last_day`); see `has_valid_period`."""
    return journal.groupBy("journal_id").agg(
        extract_date(F.min("journal_from")).alias("first_day"),
        extract_date(F.max("journal_to")).alias("last_day"),
    )


def has_valid_period() -> Column:
    """Return whether the start and end dates are non-null and in order. Placeholder dates count as real dates."""
    return F.col("first_day") <= F.col("last_day")


def period_days() -> Column:
    """Return the period length in days, including the start and end dates."""
    return F.datediff("last_day", "first_day") + 1


def planned_items(journal: DataFrame) -> DataFrame:
    """Return one row per journal and item with the maximum of each price, cost and quantity limit."""
    term_cols = (
        "promo_value",
        "previous_price",
        "promo_cost",
        "last_cost",
        "qty_min",
        "qty_max",
    )
    items_df = journal.filter(F.col("item_id").isNotNull())
    return items_df.groupBy("journal_id", "item_id").agg(
        *[F.max(name).alias(name) for name in term_cols]
    )


def item_periods(journal: DataFrame) -> DataFrame:
    """Join planned items to their journal's period, keeping only journals with a valid period."""
    return join_null_safe(
        planned_items(journal),
        journal_periods(journal).filter(has_valid_period()),
        ["journal_id"],
    )


def filter_released(journal: DataFrame) -> DataFrame:
    """Drop journal rows marked as not released to the tills (`posted5` is 0)."""
    return journal.filter(~F.col("posted5").eqNullSafe(0))


def trading_days(lines: DataFrame) -> Column:
    """Return a scalar subquery that collects the distinct days with receipt lines into an array.

    The array size is bounded by the number of calendar days.
    """
    return lines.select("oper_day").distinct().agg(F.collect_list("oper_day")).scalar()


def expand_to_trading_days(
    periods: DataFrame, lines: DataFrame, days_before: int = 0, days_after: int = 0
) -> DataFrame:
    """Explode each period, padded by `days_before` and `days_after`, into one row per `oper_day` found in `lines`.

    This turns a range condition into an equi-join key. A period that runs until 2099 only produces rows for its
    trading days.
    """
    start = F.date_sub("first_day", days_before)
    end = F.date_add("last_day", days_after)
    days_in_range = F.filter("trading_days", lambda day: day.between(start, end))
    return (
        periods.withColumn("trading_days", trading_days(lines))
        .withColumn("oper_day", F.explode(days_in_range))
        .drop("trading_days")
    )


def daily_promo_load(journal: DataFrame, year: int) -> DataFrame:
    """Count the projects, journals and items on promotion per day and sales channel in `year`."""
    clamped_dates = {
        "first_day": F.greatest("first_day", F.lit(date(year, 1, 1))),
        "last_day": F.least("last_day", F.lit(date(year, 12, 31))),
    }
    periods = (
        journal_periods(journal)
        .filter(has_valid_period())
        .withColumns(clamped_dates)
        .filter(has_valid_period())
    )
    listings = journal.select(
        "channel", "project_id", "journal_id", "item_id"
    ).distinct()
    id_cols_by_kind = {
        "projects": "project_id",
        "journals": "journal_id",
        "items": "item_id",
    }
    members = join_null_safe(listings, periods, ["journal_id"]).unpivot(
        ["channel", "first_day", "last_day"],
        [
            F.col(column).cast("string").alias(kind)
            for kind, column in id_cols_by_kind.items()
        ],
        "kind",
        "member",
    )
    # A member's merged periods never overlap, so counting periods gives the distinct member count per day.
    merged_periods = merge_periods(
        members.filter(F.col("member").isNotNull()), ("member", "kind", "channel")
    )
    return (
        daily_counts(merged_periods, ("channel", "kind"))
        .groupBy(F.col("day").alias("calendar_day"), "channel")
        .agg(
            *[
                sum_if(F.col("kind") == kind, "periods").alias(kind)
                for kind in id_cols_by_kind
            ]
        )
    )


def overlapping_promotions(journal: DataFrame) -> DataFrame:
    """Return pairs of journals with overlapping periods for the same item, where discounts would stack."""
    periods = item_periods(journal).select(
        "item_id", "journal_id", "first_day", "last_day"
    )
    return find_overlapping_periods(periods, ["item_id"], "journal_id").select(
        "item_id",
        F.col("id_a").alias("journal_a"),
        F.col("id_b").alias("journal_b"),
        F.col("first_day").alias("overlap_from"),
        F.col("last_day").alias("overlap_to"),
        period_days().alias("overlap_days"),
    )


def item_promo_spells(journal: DataFrame) -> DataFrame:
    """Merge each item's promotions into contiguous periods, with the gap in days before each one."""
    return merge_periods(item_periods(journal), ["item_id"]).select(
        "item_id",
        F.col("first_day").alias("spell_from"),
        F.col("last_day").alias("spell_to"),
        period_days().alias("days"),
        F.col("periods").alias("journals"),
        "rest_days",
    )
