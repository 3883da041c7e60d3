"""Daily totals of enriched lines per shop, at item, promotion and shop level.

Rows with a null in the grouping key are excluded. Refunds keep their sign, so totals are net of refunds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY, SHOP_DAY_KEY
from tillfold.functions.numbers import sum_money, sum_quantity
from tillfold.functions.predicates import all_not_null, ascending
from tillfold.operators.ranking import first_per_group
from tillfold.report.enrichment import get_rows_for_totals
from tillfold.report.rules import BY_NAME, ReportRules

ITEM_DAY_KEY = (*SHOP_DAY_KEY, "goods_code")


def receipt_count_key(rules: ReportRules) -> Column:
    """Return the key for counting receipts. Null fiscal numbers are not counted; composite keys always are."""
    return (
        F.col(rules.receipt_key[0])
        if len(rules.receipt_key) == 1
        else F.struct(*rules.receipt_key)
    )


def item_day_totals(enriched: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Aggregate sales, receipt count, discount and quantity by item, shop and day."""
    return (
        get_rows_for_totals(enriched, rules)
        .filter(all_not_null(*ITEM_DAY_KEY))
        .groupBy(*ITEM_DAY_KEY)
        .agg(
            sum_money("line_amount").alias("item_sales"),
            F.count_distinct(receipt_count_key(rules)).alias("item_receipts"),
            sum_money("line_discount").alias("item_discount"),
            sum_quantity(rules.qty_col).alias("item_qty"),
        )
    )


def promo_day_totals(enriched: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Aggregate sales and receipt count by promotion, shop and day."""
    group_cols = (*SHOP_DAY_KEY, rules.promo_col)
    return (
        get_rows_for_totals(enriched, rules, per_promotion=True)
        .filter(all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(
            sum_money("line_amount").alias("promo_sales"),
            F.count_distinct(receipt_count_key(rules)).alias("promo_receipts"),
        )
    )


def first_row_per_receipt(
    enriched: DataFrame, rules: ReportRules = BY_NAME
) -> DataFrame:
    """Deduplicate to one row per receipt, so that each header total is counted once.

    If the receipt key is the fiscal number alone, later receipts that reuse a number are dropped.
    """
    return first_per_group(
        enriched,
        rules.receipt_key,
        ascending(*RECEIPT_KEY, "line_no", "receipt_amount"),
    )


def shop_day_totals(enriched: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Aggregate sales (from receipt header totals) and receipt count by shop and day."""
    return (
        first_row_per_receipt(enriched, rules)
        .filter(all_not_null(*SHOP_DAY_KEY))
        .groupBy("shop", "oper_day")
        .agg(
            sum_money("receipt_amount").alias("shop_sales"),
            F.count(receipt_count_key(rules)).alias("shop_receipts"),
        )
    )
