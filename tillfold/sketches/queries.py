"""Approximate queries and samples over a data directory. Output goes to `output_dir`, or a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.numbers import sum_money
from tillfold.sinks.outputs import write_table
from tillfold.sinks.scratch import create_scratch_folder
from tillfold.sketches import distributions, reach, sampling
from tillfold.sources.tables import Tables


def approx_promo_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per promotion and day, then estimate weekly and overall reach from the sketches alone."""
    output_dir = output_dir or create_scratch_folder(spark, "reach")
    sketches = reach.daily_reach_sketches(Tables(spark, data_dir).discounts)
    return reach.promo_reach(write_table(sketches, f"{output_dir}/reach_sketches"))


def approx_promo_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardholder overlap between the 20 most used promotions."""
    return reach.audience_overlap(Tables(spark, data_dir).discounts)


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of receipt totals per shop, with and without a discount."""
    return distributions.receipt_quantiles(Tables(spark, data_dir).lines)


def approx_heavy_promo_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the promotion and product pairs that occur most often in discounts (heavy hitters)."""
    return distributions.frequent_promo_goods(Tables(spark, data_dir).discounts)


def stratified_receipt_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines of a deterministic 5% sample of each shop's receipts and return the receipts with weights."""
    output_dir = output_dir or create_scratch_folder(spark, "sample")
    sample = write_table(
        sampling.sample_lines(Tables(spark, data_dir).lines),
        f"{output_dir}/sampled_lines",
    )
    return sample.groupBy(*RECEIPT_KEY).agg(
        F.count("*").alias("line_rows"),
        sum_money("line_amount").alias("sales"),
        F.first("weight").alias("weight"),
    )
