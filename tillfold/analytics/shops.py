"""Daily trends and outliers per shop. Window functions run on data pre-aggregated to one row per shop and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.analytics.promotions import is_promotion
from tillfold.domain import LINE_KEY, SHOP_DAY_KEY
from tillfold.functions.numbers import sum_money, ratio, ratio_or_zero
from tillfold.functions.predicates import all_not_null
from tillfold.report.enrichment import align_discounts


def promo_share_trend(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute each shop's promoted share of sales: daily, rolling seven-day and lagged by one week."""
    promo_flags = (
        align_discounts(discounts)
        .filter(is_promotion())
        .select(*LINE_KEY, F.lit(True).alias("promoted"))
    )
    # Union the two tables so that a single aggregation replaces a distinct and a join.
    line_totals = (
        lines.select(*LINE_KEY, "line_amount")
        .unionByName(promo_flags, allowMissingColumns=True)
        .filter(all_not_null(*SHOP_DAY_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("line_amount").alias("amount"),
            F.bool_or("promoted").alias("promoted"),
            F.bool_or(F.col("promoted").isNull()).alias("sold"),
        )
    )
    daily_sales = (
        line_totals.filter("sold")
        .groupBy("shop", "oper_day")
        .agg(
            sum_money("amount").alias("sales"),
            sum_money(F.when(F.col("promoted"), F.col("amount"))).alias(
                "promoted_sales"
            ),
        )
        .withColumn("share", ratio_or_zero("promoted_sales", "sales"))
    )
    day_window = Window.partitionBy("shop").orderBy(F.unix_date("oper_day"))
    window_7d = day_window.rangeBetween(-6, 0)
    return daily_sales.withColumns(
        {
            "share_7d": ratio_or_zero(
                F.sum("promoted_sales").over(window_7d), F.sum("sales").over(window_7d)
            ),
            "share_week_before": F.first("share").over(day_window.rangeBetween(-7, -7)),
        }
    )


def shop_day_discount_outliers(
    lines: DataFrame, min_days: int = 14, threshold: float = 5
) -> DataFrame:
    """Return days whose discount share is more than `threshold` median absolute deviations from the shop's median.

    Medians are used instead of means because they are robust to the outliers being detected.
    """
    shop_window = Window.partitionBy("shop")
    deviation = F.col("discount_share") - F.col("median_share")
    return (
        lines.filter(all_not_null(*SHOP_DAY_KEY))
        .groupBy("shop", "oper_day")
        .agg(
            sum_money("line_amount").alias("sales"),
            sum_money("line_discount").alias("discount"),
        )
        .filter(F.col("sales") > 0)
        .withColumn("discount_share", ratio("discount", "sales"))
        .withColumns(
            {
                "median_share": F.median("discount_share").over(shop_window),
                "days": F.count("*").over(shop_window),
            }
        )
        .withColumn("mad", F.median(F.abs(deviation)).over(shop_window))
        .filter(
            (F.col("days") >= min_days)
            & (F.col("mad") > 0)
            & (F.abs(deviation) > threshold * F.col("mad"))
        )
        .withColumn("score", ratio(deviation, "mad"))
        .drop("days")
    )
