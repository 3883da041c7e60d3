"""Analytics query entry points that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillfold.analytics import (
    baskets,
    bridge,
    card_value,
    effectiveness,
    goods,
    loyalty,
    promotions,
    shops,
)
from tillfold.report.queries import enriched_lines
from tillfold.sources.tables import Tables


def promo_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, discount and receipts by week, shop and promotion mechanic, with all subtotals."""
    return promotions.promo_sales_cube(enriched_lines(spark, data_dir))


def top_goods_per_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by sales for each promotion, with their share of its total sales."""
    tables = Tables(spark, data_dir)
    return promotions.top_goods_per_promo(tables.lines, tables.discounts)


def stacked_promo_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each line's revenue across its stacked promotions without double counting."""
    tables = Tables(spark, data_dir)
    return promotions.stacked_promo_attribution(tables.lines, tables.discounts)


def promo_basket_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's halo sales and compare its basket value with the overall average."""
    tables = Tables(spark, data_dir)
    return promotions.promo_basket_halo(tables.lines, tables.discounts)


def promo_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned promotion item with its actual sales and margin."""
    tables = Tables(spark, data_dir)
    return effectiveness.promo_plan_vs_actual(
        tables.journal, tables.lines, tables.discounts
    )


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's daily sales during a promotion with its non-promoted days before and after."""
    tables = Tables(spark, data_dir)
    return effectiveness.promo_uplift(tables.journal, tables.lines)


def placement_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion uplift by in-store placement."""
    tables = Tables(spark, data_dir)
    return effectiveness.placement_uplift(tables.journal, tables.lines)


def ticket_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often and how soon card holders return after visits with and without the repeat-purchase ticket."""
    return loyalty.ticket_repeat_purchase(Tables(spark, data_dir).discounts)


def promo_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of card holders, split by the type of their first promotion."""
    return loyalty.promo_cohort_retention(Tables(spark, data_dir).discounts)


def basket_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that are bought together, with confidence and lift."""
    return baskets.basket_pair_affinity(Tables(spark, data_dir).lines)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four items."""
    return baskets.frequent_baskets(Tables(spark, data_dir).lines)


def goods_basket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank centrality in the co-purchase graph."""
    return baskets.goods_basket_rank(Tables(spark, data_dir).lines)


def shelf_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each shop's shelf price history from receipts, as validity periods."""
    return goods.shelf_price_history(Tables(spark, data_dir).lines)


def goods_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign items to ABC classes by sales and report each item's discount share."""
    return goods.goods_abc_classes(Tables(spark, data_dir).lines)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group goods codes that identify the same product over time, linked through shared barcodes."""
    return goods.product_identity_groups(Tables(spark, data_dir).lines)


def promo_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's promoted share of sales: daily, rolling seven-day and lagged by one week."""
    tables = Tables(spark, data_dir)
    return shops.promo_share_trend(tables.lines, tables.discounts)


def shop_day_discount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a shop's discount share is an outlier relative to its own median."""
    return shops.shop_day_discount_outliers(Tables(spark, data_dir).lines)


def category_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's week-over-week sales change into volume, price, discount and range effects."""
    tables = Tables(spark, data_dir)
    return bridge.category_sales_bridge(tables.lines, tables.catalog)


def card_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 4, 14)
) -> DataFrame:
    """Score each loyalty card by recency, frequency and spend (RFM) and report its discount share."""
    tables = Tables(spark, data_dir)
    return card_value.card_value_scores(tables.card_scans, tables.lines, as_of)
