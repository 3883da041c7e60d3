"""Compliance audits that validate point-of-sale data against the promotion plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import CARD_ONLY_KIND, RECEIPT_KEY, TILL_CODES
from tillfold.functions.dates import extract_date
from tillfold.functions.numbers import sum_money, coalesce_zero
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.plans.schedule import (
    item_periods,
    journal_periods,
    expand_to_trading_days,
    planned_items,
    filter_released,
)
from tillfold.sources.literals import create_single_column_df


def discounts_outside_plan(discounts: DataFrame, journal: DataFrame) -> DataFrame:
    """Aggregate discounts that violate the plan by promo code, shop and the first matching `reason`.

    The checks run in order: unknown journal, item not listed in the journal, sale date outside its period, and
    quantity below or above its limits. Codes in `TILL_CODES` do not require a plan and are excluded.
    """
    promo_discounts = discounts.filter(
        ~F.col("promo_code").isin(*TILL_CODES)
    ).withColumns({"journal_id": F.col("promo_code"), "item_id": F.col("goods_code")})
    promo_discounts = join_null_safe(
        promo_discounts,
        journal_periods(journal).withColumn("known", F.lit(True)),
        ["journal_id"],
        "left",
    )
    items = planned_items(journal).withColumn("listed", F.lit(True))
    promo_discounts = join_null_safe(
        promo_discounts, items, ("item_id", "journal_id"), "left"
    )

    in_period = extract_date("sale_time").between(F.col("first_day"), F.col("last_day"))
    quantity = F.abs("promo_qty")
    reason = (
        F.when(F.col("known").isNull(), "unknown_journal")
        .when(F.col("listed").isNull(), "unlisted_goods")
        .when(~in_period.eqNullSafe(True), "outside_period")
        .when(quantity < F.col("qty_min"), "below_minimum")
        .when((F.col("qty_max") > 0) & (quantity > F.col("qty_max")), "above_maximum")
    )
    return (
        promo_discounts.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("promo_code", "shop", "reason")
        .agg(
            F.count("*").alias("discount_rows"),
            sum_money("discount_amount").alias("discount"),
        )
    )


def missed_promo_discounts(
    journal: DataFrame, lines: DataFrame, card_scans: DataFrame
) -> DataFrame:
    """Aggregate lines that were eligible for a promotion but received no discount, by journal and shop.

    A line is eligible if a released journal lists its item, is active on its operating day and allows its
    quantity. A `card_only` journal also requires a card scan on the receipt. If none of a shop's eligible lines
    were discounted, the shop probably did not receive the promotion.
    """
    is_undiscounted = coalesce_zero("line_discount") == 0
    card_receipts = (
        card_scans.filter(all_not_null(*RECEIPT_KEY, "card_number"))
        .select(*RECEIPT_KEY)
        .distinct()
    )
    sales = (
        join_null_safe(
            lines.filter(F.col("line_qty") > 0),
            card_receipts.withColumn("with_card", F.lit(True)),
            RECEIPT_KEY,
            "left",
        )
        .groupBy(
            F.col("goods_code").alias("item_id"),
            "oper_day",
            "shop",
            "line_qty",
            "with_card",
        )
        .agg(
            F.count("*").alias("entitled_lines"),
            F.count_if(is_undiscounted).alias("missed_lines"),
            F.sum(F.when(is_undiscounted, F.col("line_amount"))).alias("missed_sales"),
        )
    )
    card_only = F.bool_or(F.col("journalnameid").eqNullSafe(CARD_ONLY_KIND)).alias(
        "card_only"
    )
    card_only_flags = filter_released(journal).groupBy("journal_id").agg(card_only)
    daily_offers = expand_to_trading_days(
        join_null_safe(
            item_periods(filter_released(journal)), card_only_flags, ["journal_id"]
        ),
        lines,
    )
    quantity = F.col("line_qty")
    max_quantity = coalesce_zero("qty_max")
    return (
        join_null_safe(sales, daily_offers, ("item_id", "oper_day"))
        .filter(
            (quantity >= coalesce_zero("qty_min"))
            & ((max_quantity <= 0) | (quantity <= max_quantity))
        )
        .filter("with_card OR NOT card_only")
        .groupBy("journal_id", "shop", "card_only")
        .agg(
            F.sum("entitled_lines").alias("entitled_lines"),
            F.sum("missed_lines").alias("missed_lines"),
            sum_money("missed_sales").alias("missed_sales"),
        )
        .filter(F.col("missed_lines") > 0)
    )


def mistyped_promo_codes(discounts: DataFrame, journal: DataFrame) -> DataFrame:
    """Return unknown promo codes that match a known code after trimming and uppercasing, with discount totals.

    The report treats these discounts as non-promotional. `intended_code` is the suggested replacement code.
    """
    till_codes = create_single_column_df(
        journal.sparkSession, "promo_code string", TILL_CODES
    )
    known_codes = (
        journal.select(F.col("journal_id").alias("promo_code"))
        .union(till_codes)
        .distinct()
    )
    normalized_code = F.upper(F.trim("promo_code")).alias("spelling")
    code_lookup = known_codes.groupBy(normalized_code).agg(
        F.min("promo_code").alias("intended_code")
    )
    code_usage = discounts.groupBy("promo_code").agg(
        normalized_code,
        F.count("*").alias("discount_rows"),
        sum_money("discount_amount").alias("discount"),
    )
    mistyped_codes = code_usage.join(known_codes, "promo_code", "left_anti").join(
        code_lookup, "spelling"
    )
    return mistyped_codes.select(
        "promo_code", "intended_code", "discount_rows", "discount"
    )


def previous_price_check(
    journal: DataFrame, lines: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compare each advertised previous price with the shelf prices in the lookback period before its promotion.

    A price is `inflated` if it exceeds the highest price charged by any shop. Items with no advertised previous
    price or no sales in the period are excluded.
    """
    advertised_prices = join_null_safe(
        planned_items(journal), journal_periods(journal), ["journal_id"]
    ).select(
        "journal_id",
        "item_id",
        F.col("first_day").alias("start_date"),
        F.col("previous_price").alias("claimed_price"),
    )
    daily_prices = (
        lines.filter("line_qty > 0 AND unit_price > 0")
        .groupBy(F.col("goods_code").alias("item_id"), "oper_day")
        .agg(F.min("unit_price").alias("lowest"), F.max("unit_price").alias("highest"))
    )
    # Exploding the lookback dates turns the range join into an equi-join and reduces skew from hot items.
    lookback_dates = F.sequence(
        F.date_sub("start_date", lookback_days), F.date_sub("start_date", 1)
    )
    exploded_prices = advertised_prices.filter(
        F.col("claimed_price").isNotNull()
    ).withColumn("oper_day", F.explode(lookback_dates))
    return (
        join_null_safe(exploded_prices, daily_prices, ("item_id", "oper_day"))
        .groupBy(*advertised_prices.columns)
        .agg(
            F.min("lowest").alias("lowest_price"),
            F.max("highest").alias("highest_price"),
            F.max_by("highest", "oper_day").alias("last_price"),
        )
        .withColumn("inflated", F.col("claimed_price") > F.col("highest_price"))
    )
