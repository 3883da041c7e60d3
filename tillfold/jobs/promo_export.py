"""Export promoted lines in a layout that lets each promotion's owner read only their own rows.

Promotion names make poor partition values: there are thousands, and they may be empty, too long or differ only
in case. Instead, rows are hash-partitioned by name into a fixed number of buckets and sorted by name within each
file. A read is pruned to one partition, where Parquet statistics skip the other promotions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.predicates import null_safe_not_in
from tillfold.report.enrichment import filter_promoted_rows
from tillfold.sinks.outputs import write_table

# Mechanics of discounts that originate at the till and have no promotion owner.
DEFAULT_EXCLUDED_MECHANICS = ("coupon", "markdown")
_NUM_NAME_BUCKETS = 32


def _hash_to_bucket(promo_name: Column) -> Column:
    return F.pmod(F.xxhash64(promo_name), F.lit(_NUM_NAME_BUCKETS)).cast("int")


def export_promotions(
    enriched: DataFrame,
    folder: str,
    excluded_mechanics: Collection[str] = DEFAULT_EXCLUDED_MECHANICS,
) -> DataFrame:
    """Write and return the lines that have a promotion name, filtering out `excluded_mechanics`."""
    promoted_df = filter_promoted_rows(enriched).filter(
        null_safe_not_in("mechanic", excluded_mechanics)
    )
    bucketed_df = promoted_df.withColumn(
        "name_bucket", _hash_to_bucket(F.col("promo_name"))
    )
    written_df = write_table(
        bucketed_df,
        f"{folder}/by_promotion",
        split_by=["name_bucket"],
        sort_by=["promo_name"],
    )
    return written_df.drop("name_bucket")


def read_promotion(spark: SparkSession, folder: str, promo_name: str) -> DataFrame:
    """Read one promotion's rows from a folder written by `export_promotions`."""
    promo_filter = (F.col("name_bucket") == _hash_to_bucket(F.lit(promo_name))) & (
        F.col("promo_name") == promo_name
    )
    return (
        spark.read.parquet(f"{folder}/by_promotion")
        .filter(promo_filter)
        .drop("name_bucket")
    )
