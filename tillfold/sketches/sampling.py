"""Deterministic sampling of whole receipts, stratified by shop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.numbers import key_hash, ratio
from tillfold.operators.joins import join_null_safe

# Receipt hashes are bucketed into 2 ** 10 bands by their leading bits.
_BAND_BITS = 10


def sample_receipts(
    lines: DataFrame, inverse_fraction: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly 1/`inverse_fraction` of each shop's receipts, rounded up, each with its sampling `weight`.

    The receipts with the lowest key hashes are selected, so row order and duplicates do not affect the result.
    Hashes are counted per band and ranked only within bands that contribute to the sample, never across a whole shop.
    """
    receipts = (
        lines.select(*RECEIPT_KEY)
        .distinct()
        .withColumn("lot", key_hash(*RECEIPT_KEY, seed=seed))
    )
    receipts = receipts.withColumn("band", F.shiftright("lot", 64 - _BAND_BITS))
    shop_window = Window.partitionBy("shop")
    population = F.sum("count").over(shop_window)
    candidate_bands = (
        receipts.groupBy("shop", "band")
        .count()
        .withColumns(
            {
                "population": population,
                "quota": F.ceil(population / inverse_fraction),
                "in_lower_bands": F.sum("count").over(shop_window.orderBy("band"))
                - F.col("count"),
            }
        )
        .filter("in_lower_bands < quota")
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy("shop", "band").orderBy("lot", *RECEIPT_KEY)
    )
    return (
        join_null_safe(receipts, candidate_bands, ("band", "shop"))
        .withColumn("place", F.col("in_lower_bands") + rank_in_band)
        .filter("place <= quota")
        .select(*RECEIPT_KEY, ratio("population", "quota").alias("weight"))
    )


def sample_lines(
    lines: DataFrame, inverse_fraction: int = 20, seed: int = 0
) -> DataFrame:
    """Return all lines of the receipts selected by `sample_receipts`, with their receipt's `weight`."""
    return join_null_safe(
        lines, sample_receipts(lines, inverse_fraction, seed), RECEIPT_KEY
    )
