"""Report queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.report import detail, summaries, totals
from tillfold.report.enrichment import enrich
from tillfold.report.rules import BY_CODE, BY_NAME, ReportRules
from tillfold.sources.tables import Tables


def enriched_lines(
    spark: SparkSession, data_dir: str, rules: ReportRules = BY_NAME
) -> DataFrame:
    """Return receipt lines with their discounts and promotion names, excluding cash rounding."""
    tables = Tables(spark, data_dir)
    return enrich(tables.lines, tables.discounts, tables.dictionary, rules)


def item_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, receipt count, discount and promoted quantity per item, shop and day."""
    return totals.item_day_totals(enriched_lines(spark, data_dir))


def promo_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and receipt count per promotion, shop and day."""
    return totals.promo_day_totals(enriched_lines(spark, data_dir))


def shop_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and receipt count per shop and day, counting each fiscal number's header total once."""
    return totals.shop_day_totals(enriched_lines(spark, data_dir))


def distinct_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct shops in the report, with their labels."""
    return summaries.distinct_shops(enriched_lines(spark, data_dir))


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each promotion sold, on how many receipts and at what discount."""
    return summaries.promo_summary(enriched_lines(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, promoted quantity, mean promotion price and mean discount share per product name."""
    return summaries.product_summary(enriched_lines(spark, data_dir))


def promo_summary_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion summary using deduplicated lines, the full receipt key and actual quantities."""
    tables = Tables(spark, data_dir)
    return summaries.promo_summary_counted_once(
        tables.lines, tables.discounts, tables.dictionary
    )
