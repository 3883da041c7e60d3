"""Promotion effectiveness: planned promotions compared with actual sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.analytics.promotions import join_lines_to_promo_codes
from tillfold.domain import MONEY_TOTAL
from tillfold.functions.numbers import (
    sum_money,
    coalesce_zero,
    sum_quantity,
    ratio,
    ratio_or_null,
)
from tillfold.operators.joins import join_null_safe
from tillfold.plans.schedule import item_periods, expand_to_trading_days, planned_items


def promo_plan_vs_actual(
    journal: DataFrame, lines: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Compare planned price and cost with actual sales and margin per journal and item, including unsold items."""
    actuals = (
        join_lines_to_promo_codes(lines, discounts)
        .groupBy(
            F.col("promo_code").alias("journal_id"),
            F.col("goods_code").alias("item_id"),
        )
        .agg(
            sum_quantity("line_qty").alias("qty"),
            sum_money("line_amount").alias("sales"),
            F.count_distinct("shop").alias("shops"),
        )
    )
    items = join_null_safe(
        planned_items(journal), actuals, ("item_id", "journal_id"), "left"
    )
    margin = F.col("sales") - F.col("qty") * F.col("promo_cost")
    return items.withColumns(
        {name: coalesce_zero(name) for name in ("qty", "sales", "shops")}
    ).select(
        "journal_id",
        "item_id",
        F.col("promo_value").alias("planned_price"),
        F.col("promo_cost").alias("unit_cost"),
        "qty",
        "sales",
        "shops",
        ratio_or_null("sales", "qty").alias("actual_price"),
        margin.cast(MONEY_TOTAL).alias("margin"),
    )


def promo_uplift(
    journal: DataFrame, lines: DataFrame, days_before: int = 28, days_after: int = 7
) -> DataFrame:
    """Compute each planned item's uplift and its mean daily units before, during and after the promotion.

    Only trading days are counted. The baseline and post-promotion periods also exclude days on which any journal
    promotes the item. Items with no promotion days or no baseline days are dropped.
    """
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    day = F.col("oper_day")
    item_day_key = ("item_id", "oper_day")
    periods = item_periods(journal)
    promo_days = expand_to_trading_days(periods, lines).select(
        *item_day_key, F.lit(1).alias("journals")
    )
    item_sales = lines.select(
        F.col("goods_code").alias("item_id"), "oper_day", "line_qty"
    )
    item_days = (
        item_sales.unionByName(promo_days, allowMissingColumns=True)
        .groupBy(*item_day_key)
        .agg(F.sum("line_qty").alias("units"), F.sum("journals").alias("journals"))
    )

    observations = join_null_safe(
        expand_to_trading_days(periods, lines, days_before, days_after),
        item_days,
        item_day_key,
        "left",
    )
    not_promoted = F.col("journals").isNull()
    phases = {
        "promo": day.between(first_day, last_day),
        "base": not_promoted & (day < first_day),
        "after": not_promoted & (day > last_day),
    }
    day_counts = [
        F.count_if(in_phase).cast("int").alias(f"{phase}_days")
        for phase, in_phase in phases.items()
    ]
    rates = [
        ratio(
            sum_quantity(F.when(in_phase, F.col("units"))), F.count_if(in_phase)
        ).alias(f"{phase}_rate")
        for phase, in_phase in phases.items()
    ]
    return (
        observations.groupBy("journal_id", "item_id")
        .agg(*day_counts, *rates)
        .filter("promo_days > 0 AND base_days > 0")
        .withColumn("uplift", ratio_or_null("promo_rate", "base_rate"))
    )


def placement_uplift(journal: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate `promo_uplift` by in-store placement.

    `uplift` is the units sold on promotion divided by the units expected at the items' baseline rates.
    An item with multiple placements is counted under each.
    """
    placements = (
        journal.select("journal_id", "item_id", "placement").dropna().distinct()
    )
    return (
        join_null_safe(
            placements, promo_uplift(journal, lines), ("item_id", "journal_id")
        )
        .groupBy("placement")
        .agg(
            F.count("*").alias("items"),
            F.sum(F.col("promo_rate") * F.col("promo_days")).alias("promo_units"),
            F.sum(F.col("base_rate") * F.col("promo_days")).alias("base_units"),
        )
        .withColumn("uplift", ratio_or_null("promo_units", "base_units"))
    )
