"""Sales by promotion code, avoiding the report's join fan-out between lines and discounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY, MONEY, RECEIPT_KEY, ROUNDING_CODE
from tillfold.functions.dates import week_start
from tillfold.functions.numbers import sum_money, ratio, ratio_or_zero
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import top_k_per_group
from tillfold.report.enrichment import align_discounts, join_on_line_key


def is_promotion() -> Column:
    """Return a predicate matching discounts with a non-null code other than the cash rounding code."""
    return F.col("promo_code") != ROUNDING_CODE


def join_lines_to_promo_codes(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Join each line to every distinct `promo_code` applied to it, deduplicating repeated discounts."""
    promo_codes = (
        align_discounts(discounts)
        .filter(is_promotion())
        .select(*LINE_KEY, "promo_code")
        .distinct()
    )
    return join_on_line_key(lines, promo_codes)


def promo_sales_cube(enriched: DataFrame) -> DataFrame:
    """Build a cube of sales, discount and exact receipt counts by week, shop and mechanic.

    `rolled_up` is a grouping ID bitmask (4 = week, 2 = shop, 1 = mechanic) that distinguishes subtotals from
    groups with a null key. A receipt belongs to one week and shop, so receipt counts are additive across those
    dimensions, and only mechanic needs distinct counts at two levels. This expands the lines 2x instead of 8x.
    """
    sum_exprs = [
        sum_money("sales").alias("sales"),
        sum_money("discount").alias("discount"),
    ]
    lines = enriched.withColumnsRenamed(
        {"line_amount": "sales", "line_discount": "discount"}
    )
    receipts = lines.groupingSets(
        [[*RECEIPT_KEY, "mechanic"], RECEIPT_KEY], *RECEIPT_KEY, "mechanic"
    ).agg(F.grouping("mechanic").alias("all_mechanics"), *sum_exprs)
    mechanic_cols = ["all_mechanics", "mechanic"]
    weekly_totals = receipts.groupBy(
        week_start("oper_day").alias("week_start"), "shop", *mechanic_cols
    ).agg(*sum_exprs, F.count("*").alias("receipts"))
    grouping_sets = [
        [*dims, *mechanic_cols]
        for dims in (["week_start", "shop"], ["week_start"], ["shop"], [])
    ]
    grouping_id = (
        4 * F.grouping("week_start") + 2 * F.grouping("shop") + F.col("all_mechanics")
    )
    return (
        weekly_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_id.alias("rolled_up"),
            *sum_exprs,
            F.sum("receipts").alias("receipts")
        )
        .select(
            "rolled_up",
            "week_start",
            "shop",
            "mechanic",
            "sales",
            "discount",
            "receipts",
        )
    )


def top_goods_per_promo(
    lines: DataFrame, discounts: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` items by sales for each promotion code, with their share of that code's total sales."""
    item_sales = (
        join_lines_to_promo_codes(
            lines.filter(F.col("goods_code").isNotNull()), discounts
        )
        .groupBy("promo_code", "goods_code")
        .agg(sum_money("line_amount").alias("sales"))
    )
    promo_totals = item_sales.groupBy("promo_code").agg(
        F.sum("sales").alias("code_sales")
    )
    top_items = top_k_per_group(
        item_sales, ["promo_code"], [F.desc("sales"), "goods_code"], k
    )
    return join_null_safe(top_items, promo_totals, ["promo_code"]).select(
        "promo_code",
        "rank",
        "goods_code",
        "sales",
        ratio_or_zero("sales", "code_sales").alias("share"),
    )


def stacked_promo_attribution(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Allocate each line's revenue across its promotion codes, weighted by absolute discount amount.

    Shares are truncated toward zero and the code with the largest weight gets the remainder, so totals reconcile
    to the cent. Revenue without a promotion is attributed to a null code.
    """
    weights = (
        align_discounts(discounts)
        .filter(is_promotion() & (F.col("discount_amount") != 0))
        .groupBy(*LINE_KEY, "promo_code")
        .agg(F.sum(F.abs("discount_amount")).alias("weight"))
    )
    line_weights = weights.groupBy(*LINE_KEY).agg(
        sum_money("weight").alias("total_weight"),
        F.min_by("promo_code", F.struct(-F.col("weight"), "promo_code")).alias(
            "heaviest"
        ),
    )
    weighted_lines = join_on_line_key(
        lines, join_on_line_key(weights, line_weights), "left"
    )

    # Credit the full line amount to the code with the largest weight, then subtract the other codes' shares.
    # This assigns it the remainder without another aggregation by line.
    is_top_code = F.col("promo_code").eqNullSafe(F.col("heaviest"))
    cents = F.expr("(line_amount * 100 * weight) div total_weight")
    credit = F.when(is_top_code, F.col("line_amount")).otherwise(
        (cents.cast("decimal(20,0)") / 100).cast(MONEY)
    )
    credits = weighted_lines.groupBy("promo_code", "heaviest").agg(
        F.count("*").alias("line_rows"),
        F.count_if(F.col("weight") < F.col("total_weight")).alias("stacked_rows"),
        sum_money(credit).alias("amount"),
    )
    zero = F.lit(0).cast("long")
    ledger_entries = F.stack(
        F.lit(2),
        "promo_code",
        "line_rows",
        "stacked_rows",
        "amount",
        "heaviest",
        zero,
        zero,
        F.when(~is_top_code, -F.col("amount")),
    )
    return (
        credits.select(
            ledger_entries.alias("promo_code", "line_rows", "stacked_rows", "amount")
        )
        .groupBy("promo_code")
        .agg(
            F.sum("line_rows").alias("line_rows"),
            F.sum("stacked_rows").alias("stacked_rows"),
            sum_money("amount").alias("attributed_sales"),
        )
    )


def promo_basket_halo(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute halo sales (other spend on the same receipts) per code; `basket_index` is 1 for an average basket."""
    sale_lines = lines.filter(F.col("line_amount") > 0)
    baskets = sale_lines.groupBy(*RECEIPT_KEY).agg(F.sum("line_amount").alias("basket"))
    receipt_promo_sales = (
        join_lines_to_promo_codes(sale_lines, discounts)
        .groupBy(*RECEIPT_KEY, "promo_code")
        .agg(F.sum("line_amount").alias("promoted"))
    )
    mean_basket = baskets.agg(ratio(F.sum("basket"), F.count("*"))).scalar()
    return (
        join_null_safe(receipt_promo_sales, baskets, RECEIPT_KEY)
        .groupBy("promo_code")
        .agg(
            F.count("*").alias("receipts"),
            sum_money("promoted").alias("promo_sales"),
            sum_money(F.col("basket") - F.col("promoted")).alias("other_sales"),
            ratio(F.sum("basket"), F.count("*")).alias("avg_basket"),
        )
        .withColumn("basket_index", ratio("avg_basket", mean_basket))
    )
