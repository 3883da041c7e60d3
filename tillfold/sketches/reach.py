"""Approximate promotion reach (distinct receipts and cardholders) and audience overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.analytics.promotions import is_promotion
from tillfold.domain import RECEIPT_KEY
from tillfold.functions.dates import week_start
from tillfold.functions.numbers import key_hash, coalesce_zero, ratio
from tillfold.functions.predicates import all_not_null
from tillfold.report.enrichment import align_discounts

# 2 ** 14 registers or samples: a standard error of about 0.8%, in at most 16 KB (HLL) or 256 KB (theta).
_HLL_PRECISION_BITS = 14


def daily_reach_sketches(discounts: DataFrame) -> DataFrame:
    """Compute exact discount counts and HyperLogLog sketches of `receipts` and `cards` per promo code and day."""
    return (
        align_discounts(discounts)
        .filter(all_not_null("promo_code", "sale_time"))
        .groupBy("promo_code", F.col("oper_day").alias("sale_day"))
        .agg(
            F.count("*").alias("discount_rows"),
            F.hll_sketch_agg(key_hash(*RECEIPT_KEY), _HLL_PRECISION_BITS).alias(
                "receipts"
            ),
            F.hll_sketch_agg(_numeric_card_id(), _HLL_PRECISION_BITS).alias("cards"),
        )
    )


def promo_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly and overall reach per promo code. Overall rows have a null `week_start`."""
    estimates = [
        coalesce_zero(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(name)
        for name in ("receipts", "cards")
    ]
    return (
        sketches.withColumn("week_start", week_start("sale_day"))
        .groupingSets(
            [["promo_code", "week_start"], ["promo_code"]], "promo_code", "week_start"
        )
        .agg(F.sum("discount_rows").alias("discount_rows"), *estimates)
    )


def audience_overlap(discounts: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate the union and intersection of cards for each pair of the `top_n` most used promo codes.

    Theta sketches support intersection, so audiences are compared without a self-join on card number.
    """
    card_discounts = discounts.filter(is_promotion() & F.col("card_number").isNotNull())
    top_promos = (
        card_discounts.groupBy("promo_code")
        .count()
        .orderBy(F.desc("count"), "promo_code")
        .limit(top_n)
    )
    # The aggregation yields at most `top_n` sketches, each of bounded size.
    audiences = (
        card_discounts.join(F.broadcast(top_promos), "promo_code", "left_semi")
        .groupBy("promo_code")
        .agg(F.theta_sketch_agg(_numeric_card_id(), _HLL_PRECISION_BITS).alias("cards"))
        .agg(
            F.sort_array(F.collect_list(F.struct("promo_code", "cards"))).alias(
                "audiences"
            )
        )
    )
    indexed_audiences = audiences.select(
        "audiences", F.posexplode("audiences").alias("place", "a")
    )
    pairs = indexed_audiences.select(
        "a", F.explode(F.slice("audiences", F.col("place") + 2, top_n)).alias("b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.cards", "b.cards", _HLL_PRECISION_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.cards", "b.cards")
    )
    return pairs.select(
        F.col("a.promo_code").alias("promo_a"),
        F.col("b.promo_code").alias("promo_b"),
        union_size.alias("either_cards"),
        F.least(intersection_size, union_size).alias("shared_cards"),
    ).withColumn("overlap", ratio("shared_cards", "either_cards"))


def _numeric_card_id() -> Column:
    """Hash the card number to a long, because the sketches would ignore an empty string."""
    return F.when(F.col("card_number").isNotNull(), F.xxhash64("card_number"))
