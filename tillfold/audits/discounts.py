"""Audits of the discount feed against the receipt lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY, RECEIPT_KEY, SHOP_DAY_KEY
from tillfold.functions.numbers import sum_money
from tillfold.operators.joins import join_null_safe
from tillfold.report.enrichment import align_discounts, join_on_line_key


def discount_reconciliation(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Reconcile receipt line discounts (`shown`) with the discount feed (`explained`) per shop and day.

    Amounts are compared at line level, so offsetting errors do not cancel out in `absolute_gap`.
    """
    receipt_discounts = lines.select(*LINE_KEY, "line_discount")
    feed_discounts = align_discounts(discounts).select(*LINE_KEY, "discount_amount")
    line_totals = (
        receipt_discounts.unionByName(feed_discounts, allowMissingColumns=True)
        .groupBy(*LINE_KEY)
        .agg(
            sum_money("line_discount").alias("shown"),
            sum_money("discount_amount").alias("explained"),
        )
    )
    abs_diff = F.abs(F.col("shown") - F.col("explained"))
    return line_totals.groupBy(*SHOP_DAY_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if(abs_diff > 0).alias("differing_lines"),
        sum_money("shown").alias("shown"),
        sum_money("explained").alias("explained"),
        sum_money(abs_diff).alias("absolute_gap"),
    )


def lost_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return discounts that the report drops because they match no line, with the first applicable `reason`.

    'after_midnight': the line exists on the previous operating day. 'line_missing': the receipt exists on the
    discount date or the previous day, but the line does not. 'receipt_missing': neither exists.
    """
    line_keys = lines.select(*LINE_KEY).distinct().withColumn("line_there", F.lit(True))
    unmatched = join_on_line_key(align_discounts(discounts), line_keys, "left").filter(
        "line_there IS NULL"
    )
    # From here on, `oper_day` is the day before the discount date. Both joins reuse one shuffle of the lines.
    unmatched = unmatched.drop("line_there").withColumn(
        "oper_day", F.date_sub("oper_day", 1)
    )
    unmatched = join_on_line_key(unmatched, line_keys, "left")
    receipt_keys = (
        lines.filter(F.col("oper_day").isNotNull())
        .withColumn(
            "oper_day", F.explode(F.array("oper_day", F.date_sub("oper_day", 1)))
        )
        .select(*RECEIPT_KEY)
        .distinct()
        .withColumn("receipt_there", F.lit(True))
    )
    reason = F.when(F.col("line_there"), "after_midnight").when(
        F.col("receipt_there"), "line_missing"
    )
    return join_null_safe(unmatched, receipt_keys, RECEIPT_KEY, "left").select(
        "sale_time",
        "shop",
        "till",
        "shift",
        "receipt_no",
        "line_no",
        "goods_code",
        "promo_code",
        "discount_amount",
        reason.otherwise("receipt_missing").alias("reason"),
    )
