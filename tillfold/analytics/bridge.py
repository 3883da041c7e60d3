"""Sales bridge that decomposes the week-over-week change in each category's sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.domain import MONEY_TOTAL
from tillfold.functions.dates import week_start
from tillfold.functions.numbers import sum_money, coalesce_zero, sum_quantity
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.sinks.scratch import materialize


def _scale_to_current_volume(amount_field: str) -> Column:
    """Scale the previous week's amount by the ratio of current to previous quantity, rounding half away from zero.

    Uses integer division on cents, because decimal division would round twice.
    """
    cents = F.expr(
        f"(200 * abs(before.{amount_field} * now.qty) + before.qty) DIV (2 * before.qty)"
    )
    signed_cents = F.when(F.col(f"before.{amount_field}") < 0, -cents).otherwise(cents)
    return (signed_cents.cast(MONEY_TOTAL) / 100).cast(MONEY_TOTAL)


def category_sales_bridge(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decompose `sales - sales_before` into volume, price, discount and range effects per week and category.

    For items sold in both weeks, the volume effect is the quantity change at the previous week's prices and
    discounts, the discount effect is the change in discounts not explained by volume, and the price effect is the
    residual. Items sold in only one of the two weeks make up the range effect. Refunds are excluded, as are weeks
    whose previous week had no sales. Items missing from the catalog are grouped under a null category.
    """
    totals = F.struct(
        sum_quantity("line_qty").alias("qty"),
        sum_money("line_amount").alias("sales"),
        sum_money("line_discount").alias("discount"),
    )
    sale_lines = lines.filter(
        all_not_null("goods_code", "oper_day", "line_amount") & (F.col("line_qty") > 0)
    )
    weekly = sale_lines.groupBy(
        "goods_code", week_start("oper_day").alias("week_start")
    ).agg(totals.alias("now"))
    weekly = materialize(weekly, "article-weeks")
    lagged = weekly.select(
        "goods_code",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("now").alias("before"),
    )
    # The array stays small because it has at most one element per calendar week.
    sales_weeks = weekly.agg(F.collect_set("week_start")).scalar()
    both_weeks_have_sales = F.array_contains(
        sales_weeks, F.col("week_start")
    ) & F.array_contains(sales_weeks, F.date_sub("week_start", 7))
    week_pairs = join_null_safe(
        weekly, lagged, ["goods_code", "week_start"], "full"
    ).filter(both_weeks_have_sales)

    sales_change = coalesce_zero("now.sales") - coalesce_zero("before.sales")
    volume_effect = _scale_to_current_volume("sales") - F.col("before.sales")
    discount_effect = _scale_to_current_volume("discount") - F.col("now.discount")
    amounts = {
        "sales": "now.sales",
        "sales_before": "before.sales",
        "volume_effect": volume_effect,
        "price_effect": sales_change - volume_effect - discount_effect,
        "discount_effect": discount_effect,
        "range_effect": F.when(~all_not_null("now", "before"), sales_change),
    }
    return (
        week_pairs.join(catalog.select("goods_code", "category"), "goods_code", "left")
        .groupBy("week_start", "category")
        .agg(*[sum_money(amount).alias(name) for name, amount in amounts.items()])
    )
