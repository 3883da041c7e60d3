"""Personalised offers: recommend items that a loyalty card has not yet bought at a discount.

An item's score is its recent popularity among card holders, boosted by the card's affinity for the item's
category (`range`), meaning the items promoted together with it. Within a category the ranking is the same for
every card, so a card's exact top `k` is found among the top items of the categories it has bought from and of
the overall ranking. This avoids a cross join of cards and items.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import ROUNDING_CODE, TILL_CODES
from tillfold.functions.dates import extract_date
from tillfold.functions.predicates import all_not_null, ascending, null_safe_not_in
from tillfold.operators.joins import join_null_safe, join_salted
from tillfold.operators.ranking import top_k_per_group, with_running_totals
from tillfold.sinks.scratch import materialize

_HALF_LIFE_DAYS = 7
# How much each item a card has bought in a category boosts that category's other items, with diminishing returns.
_AFFINITY_WEIGHT = 0.5
_SLOTS_PER_BLOCK = 256
_CARD_ITEM_KEYS = ("card_number", "goods_code")


def _card_purchases(discounts: DataFrame) -> DataFrame:
    is_valid = all_not_null(*_CARD_ITEM_KEYS, "sale_time") & null_safe_not_in(
        "promo_code", [ROUNDING_CODE]
    )
    return discounts.filter(is_valid).withColumn("day", extract_date("sale_time"))


def recommend_offers(discounts: DataFrame, as_of: date, k: int = 10) -> DataFrame:
    """Return the top `k` new items, with `rank` and `score`, for each card seen before `as_of`."""
    history = _card_purchases(discounts).filter(F.col("day") < as_of)
    promo_hash = F.when(
        null_safe_not_in("promo_code", TILL_CODES), F.xxhash64("promo_code")
    )
    purchased = history.groupBy(*_CARD_ITEM_KEYS).agg(
        F.max("day").alias("day"), F.min(promo_hash).alias("range")
    )
    purchased = materialize(purchased, "card-goods")
    rankings = materialize(_rank_items_by_category(purchased, as_of), "shelves")

    affinities = (
        join_salted(purchased, rankings, ["goods_code"], ["card_number"])
        .groupBy("card_number", "shelf")
        .count()
    )
    candidates = _generate_candidate_slots(
        materialize(affinities, "tastes"), rankings, k
    )
    boost = F.when(F.col("shelf").isNull(), 0).otherwise(
        _AFFINITY_WEIGHT * F.sqrt("count")
    )
    scored = (
        join_salted(
            materialize(candidates, "slots"), rankings, ["slot"], ["card_number"]
        )
        .groupBy(*_CARD_ITEM_KEYS)
        .agg(F.max(F.col("popularity") * (1 + boost)).alias("score"))
    )
    new_items = join_null_safe(scored, purchased, _CARD_ITEM_KEYS, "left_anti")
    top_offers = top_k_per_group(
        new_items, ["card_number"], [F.desc("score"), "goods_code"], k
    )
    return top_offers.select("card_number", "rank", "goods_code", "score")


def _generate_candidate_slots(
    affinities: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return each card's candidate positions (`slot`) in every category (`shelf`) it has bought `count` items from.

    The card may already have bought all the top items, so the first `count + k` positions are taken. For a shared
    card that can be much of the assortment, so the positions are split into blocks and repartitioned.
    """
    bounds = rankings.groupBy("shelf").agg(
        F.min("slot").alias("head"), F.max("slot").alias("tail")
    )
    slot_ranges = join_salted(affinities, bounds, ["shelf"], ["card_number"])
    slot_ranges = slot_ranges.withColumn(
        "tail", F.least("tail", F.col("head") + F.col("count") + k - 1)
    )
    blocks = slot_ranges.withColumn(
        "head", F.explode(F.sequence("head", "tail", F.lit(_SLOTS_PER_BLOCK)))
    )
    slots = F.sequence("head", F.least("tail", F.col("head") + _SLOTS_PER_BLOCK - 1))
    return blocks.repartition("card_number", "head").select(
        "card_number", "count", F.explode(slots).alias("slot")
    )


def _rank_items_by_category(purchased: DataFrame, as_of: date) -> DataFrame:
    """Assign each item a `slot` by descending `popularity`, both in its category (`shelf`) and overall (null `shelf`)."""
    recency_weight = F.pow(0.5, F.datediff(F.lit(as_of), "day") / _HALF_LIFE_DAYS)
    # Sum as decimals so that equally popular items tie regardless of row order.
    items = purchased.groupBy("goods_code").agg(
        F.sum(recency_weight.cast("decimal(8,7)")).cast("double").alias("popularity"),
        F.min("range").alias("range"),
    )
    category = F.explode(F.array_distinct(F.array("range", F.lit(None))))
    category_items = items.select("goods_code", "popularity", category.alias("shelf"))
    order = [*ascending("shelf"), F.desc("popularity"), "goods_code"]
    return with_running_totals(category_items, order, {"slot": F.lit(1)})


def with_later_purchases(
    offers: DataFrame, discounts: DataFrame, as_of: date
) -> DataFrame:
    """Add `bought_later`: whether the card got a discount on the offered item on or after `as_of`."""
    later_purchases = (
        _card_purchases(discounts)
        .filter(F.col("day") >= as_of)
        .select(*_CARD_ITEM_KEYS)
        .distinct()
    )
    flagged = join_null_safe(
        offers,
        later_purchases.withColumn("bought_later", F.lit(True)),
        _CARD_ITEM_KEYS,
        "left",
    )
    return flagged.fillna({"bought_later": False})
