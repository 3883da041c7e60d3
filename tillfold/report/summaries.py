"""Summaries of enriched lines across all shops and days, by promotion and by product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY, RECEIPT_KEY, SHOP_DAY_KEY
from tillfold.functions.numbers import (
    count_distinct_keys,
    sum_money,
    coalesce_zero,
    sum_quantity,
    ratio_or_zero,
    round_half_even,
)
from tillfold.functions.predicates import all_not_null
from tillfold.functions.text import shop_label
from tillfold.report.enrichment import (
    align_discounts,
    attach_promo_names,
    get_rows_for_totals,
    filter_excluded_promotions,
    join_on_line_key,
    deduplicate_lines,
    filter_promoted_rows,
)
from tillfold.report.metrics import avg_promo_price, discount_share, has_group_totals
from tillfold.report.rules import BY_NAME, ReportRules
from tillfold.report.totals import ITEM_DAY_KEY

PURCHASE_KEY = ("file_id", "purchase_no")


def promo_summary(
    enriched: DataFrame, rules: ReportRules = BY_NAME, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales, receipt count and discount by the `per` columns, promotion and mechanic.

    Lines with no promotion and lines whose code is missing from the dictionary both fall in the null group.
    """
    return (
        get_rows_for_totals(enriched, rules, per_promotion=True)
        .groupBy(*per, rules.promo_col, "mechanic")
        .agg(
            sum_money("line_amount").alias("sales"),
            count_distinct_keys(*rules.receipt_key).alias("receipts"),
            sum_money("line_discount").alias("discount"),
        )
    )


def product_summary(enriched: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Aggregate sales, quantity, mean promotion price and mean discount share by product name.

    The means average the ratios of the metric lines. Each ratio is constant per item, shop and day, so
    weighting those groups by row count avoids joining the totals back to the lines.
    Input that already has the group totals skips this pre-aggregation.
    """
    rows = get_rows_for_totals(enriched, rules)
    if has_group_totals(rows):
        row_measures = {
            "row_count": F.lit(1),
            "sales": F.col("line_amount"),
            "qty": F.col(rules.qty_col),
        }
        with_totals = rows.withColumns(row_measures)
    else:
        with_totals = _aggregate_item_day_products(rows, rules)
    ratios = {"mean_price": avg_promo_price(), "mean_discount_share": discount_share()}
    return with_totals.groupBy("product_name").agg(
        sum_money("sales").alias("sales"),
        sum_quantity("qty").alias("qty"),
        *[
            round_half_even(
                F.sum(ratio * F.col("row_count")) / F.sum("row_count")
            ).alias(name)
            for name, ratio in ratios.items()
        ],
    )


def _aggregate_item_day_products(rows: DataFrame, rules: ReportRules) -> DataFrame:
    """Aggregate by item, shop, day and product name, then add the item's totals for that shop and day."""
    product_totals = rows.groupBy(*ITEM_DAY_KEY, "product_name").agg(
        F.count("*").alias("row_count"),
        sum_money("line_amount").alias("sales"),
        sum_money("line_discount").alias("discount"),
        sum_quantity(rules.qty_col).alias("qty"),
    )
    item_day_window = Window.partitionBy(*ITEM_DAY_KEY)
    return product_totals.withColumns(
        {
            f"item_{name}": F.when(
                all_not_null(*ITEM_DAY_KEY), F.sum(name).over(item_day_window)
            )
            for name in ("sales", "discount", "qty")
        }
    )


def recovered_sales(enriched: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Aggregate promotion totals by shop and day, with the row count and sales of `recovered` lines."""
    return (
        get_rows_for_totals(enriched, rules, per_promotion=True)
        .groupBy(*SHOP_DAY_KEY, rules.promo_col)
        .agg(
            sum_money("line_amount").alias("sales"),
            sum_money("line_discount").alias("discount"),
            F.count_distinct(*rules.receipt_key).alias("receipts"),
            F.count_if("recovered").alias("recovered_rows"),
            sum_money(F.when(F.col("recovered"), F.col("line_amount"))).alias(
                "recovered_sales"
            ),
        )
    )


def build_purchase_reconciliation(
    purchases: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return each source purchase's line count alongside its rows, promoted rows and sales in the report."""
    report_totals = enriched.groupBy(*PURCHASE_KEY).agg(
        F.count("*").alias("report_rows"),
        F.count("promo_name").alias("promoted_rows"),
        sum_money("line_amount").alias("sales"),
    )
    return (
        purchases.withColumnRenamed("rows", "line_rows")
        .join(report_totals, list(PURCHASE_KEY), "left")
        .fillna(0)
    )


def distinct_shops(enriched: DataFrame) -> DataFrame:
    """Return the distinct shops in the report with their labels. A null shop is mapped to shop 0."""
    shops = enriched.select(coalesce_zero("shop").alias("shop")).distinct()
    return shops.withColumn("shop_label", shop_label("shop"))


def shop_summary(metrics: DataFrame) -> DataFrame:
    """Summarize the metric lines by shop: label, row count, day count, sales and discount."""
    return metrics.groupBy("shop").agg(
        shop_label("shop").alias("shop_label"),
        F.count("*").alias("row_count"),
        F.count_distinct("oper_day").alias("days"),
        sum_money("line_amount").alias("sales"),
        sum_money("line_discount").alias("discount"),
    )


def promo_summary_counted_once(
    lines: DataFrame, discounts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build the promotion summary without double counting.

    Lines are deduplicated to their latest version and counted once per promotion name, or under null if they
    have none. A line whose only discount is cash rounding is treated as unpromoted rather than dropped.
    """
    promos = filter_promoted_rows(
        filter_excluded_promotions(
            attach_promo_names(align_discounts(discounts), dictionary)
        )
    )
    return (
        join_on_line_key(
            deduplicate_lines(lines),
            promos.select(*LINE_KEY, "promo_name").distinct(),
            "left",
        )
        .groupBy("promo_name")
        .agg(
            F.count("*").alias("lines"),
            count_distinct_keys(*RECEIPT_KEY).alias("receipts"),
            sum_money("line_amount").alias("sales"),
            sum_money("line_discount").alias("discount"),
            sum_quantity("line_qty").alias("qty"),
        )
        .withColumn("avg_price", ratio_or_zero("sales", "qty"))
    )
