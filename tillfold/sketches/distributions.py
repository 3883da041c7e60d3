"""Approximate percentiles and frequent items, computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.numbers import coalesce_zero
from tillfold.functions.predicates import all_not_null

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-aggregate the per-task sketches into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def receipt_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles of receipt totals by shop and discount status, with a rank error of 1/`accuracy`."""
    receipts = (
        lines.filter(F.col("shop").isNotNull())
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.max("receipt_amount").alias("amount"),
            (coalesce_zero(F.max("receipt_discount")) > 0).alias("discounted"),
        )
        .filter(F.col("amount") > 0)
    )
    shop_stats = receipts.groupBy("shop", "discounted").agg(
        F.count("*").alias("receipts"),
        F.percentile_approx("amount", list(_PERCENTILES.values()), accuracy).alias(
            "percentiles"
        ),
    )
    percentile_cols = {
        name: F.col("percentiles")[index] for index, name in enumerate(_PERCENTILES)
    }
    return shop_stats.withColumns(percentile_cols).drop("percentiles")


def frequent_promo_goods(
    discounts: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the promo and goods code pairs in at least 1/`inverse_support` of discounts, with estimated counts.

    A frequent-items sketch never undercounts, and at this size overcounts by less than half the threshold.
    There are thus no false negatives, and no pair below half the threshold is reported. Only sketches are shuffled.
    """
    max_items_tracked = F.lit(8 * inverse_support)
    pair_key = F.concat_ws(" ", F.col("goods_code").cast("string"), "promo_code")
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", pair_key, max_items_tracked
    ).alias("sketch")
    combined_sketch = F.call_function(
        "approx_top_k_combine", "sketch", max_items_tracked
    ).alias("sketch")
    merged = (
        discounts.filter(all_not_null("promo_code", "goods_code"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch, F.count("*").alias("rows"))
        # Spark fails when combining zero sketches. Grouping by a constant makes empty input produce no rows instead.
        .groupBy(F.lit("all"))
        .agg(combined_sketch, F.sum("rows").alias("total_rows"))
    )
    candidates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * inverse_support)
    )
    key_parts = F.split("item", " ", 2)
    return (
        merged.select("total_rows", F.inline(candidates))
        .filter(F.col("count") * inverse_support >= F.col("total_rows"))
        .select(
            key_parts[1].alias("promo_code"),
            key_parts[0].cast("long").alias("goods_code"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
