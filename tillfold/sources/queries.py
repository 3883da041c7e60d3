"""Data quality checks for the XML files delivered to a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.sources.feeds import read_receipt_lines
from tillfold.sources.inspection import profile_attributes, check_deliveries
from tillfold.sources.layouts import RECEIPT_HEADERS
from tillfold.sources.salvage import salvage_receipts
from tillfold.sources.tables import Tables


def _load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {"receipts": tables.receipt_files, "discounts": tables.discount_files}


def feed_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file of both feeds as empty, malformed, ok, or a duplicate of an earlier delivery."""
    return check_deliveries(_load_feeds(spark, data_dir))


def feed_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes actually present in the feeds, including when each was first seen."""
    return profile_attributes(_load_feeds(spark, data_dir))


def damaged_receipt_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the readable headers and lines of malformed or truncated receipts."""
    rejected_df = read_receipt_lines(
        Tables(spark, data_dir).receipt_files, RECEIPT_HEADERS
    ).rejected
    return salvage_receipts(rejected_df)
