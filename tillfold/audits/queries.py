"""Query entry points that run the audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.audits import compliance, dictionary, discounts, receipts
from tillfold.sources.tables import Tables


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded receipts whose header totals do not match the sums of their lines."""
    return receipts.receipt_reconciliation(Tables(spark, data_dir).lines)


def fiscal_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fiscal numbers shared by multiple receipts and the sales lost by deduplicating on that number."""
    return receipts.fiscal_number_reuse(Tables(spark, data_dir).lines)


def receipt_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing receipts from gaps in each till shift's receipt number sequence."""
    return receipts.receipt_number_gaps(Tables(spark, data_dir).lines)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's distribution of receipt ingestion lag, in days since the operating day."""
    return receipts.delivery_lateness(Tables(spark, data_dir).lines)


def discount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile receipt line discounts with the discount feed."""
    tables = Tables(spark, data_dir)
    return discounts.discount_reconciliation(tables.lines, tables.discounts)


def lost_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts that the report drops because they match no receipt line, with the reason."""
    tables = Tables(spark, data_dir)
    return discounts.lost_discounts(tables.lines, tables.discounts)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used (goods code, promo code) keys with missing, duplicate or conflicting dictionary entries."""
    tables = Tables(spark, data_dir)
    return dictionary.dictionary_coverage(tables.discounts, tables.dictionary)


def product_name_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate product names."""
    return dictionary.product_name_near_duplicates(Tables(spark, data_dir).dictionary)


def discounts_outside_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounts with an unknown journal, an unlisted item, or an out-of-range date or quantity."""
    tables = Tables(spark, data_dir)
    return compliance.discounts_outside_plan(tables.discounts, tables.journal)


def missed_promo_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines that were eligible for an active promotion but sold at full price, by journal and shop."""
    tables = Tables(spark, data_dir)
    return compliance.missed_promo_discounts(
        tables.journal, tables.lines, tables.card_scans
    )


def mistyped_promo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promo codes that differ from a known code only in case or leading and trailing spaces."""
    tables = Tables(spark, data_dir)
    return compliance.mistyped_promo_codes(tables.discounts, tables.journal)


def previous_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised previous prices with the shelf prices in the 30 days before each promotion."""
    tables = Tables(spark, data_dir)
    return compliance.previous_price_check(tables.journal, tables.lines)
