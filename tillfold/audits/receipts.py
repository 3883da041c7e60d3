"""Audits that depend only on the loaded receipt lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.domain import MONEY_TOTAL, RECEIPT_KEY
from tillfold.functions.dates import extract_date
from tillfold.functions.numbers import sum_money, coalesce_zero
from tillfold.functions.predicates import all_not_null, ascending_key
from tillfold.operators.joins import join_null_safe

_SHIFT_KEY = ("shop", "till", "shift")


def receipt_reconciliation(lines: DataFrame) -> DataFrame:
    """Return each load of a receipt whose header totals are null or differ from the sums of its lines.

    Rows are not deduplicated, because duplicates are one of the errors this audit detects.
    """
    receipt_loads = lines.groupBy(*RECEIPT_KEY, "loaded_at").agg(
        F.count("*").alias("line_rows"),
        F.max("receipt_amount").alias("header_amount"),
        sum_money("line_amount").alias("lines_amount"),
        F.max("receipt_discount").alias("header_discount"),
        sum_money("line_discount").alias("lines_discount"),
    )
    return receipt_loads.filter(
        "NOT (header_amount <=> lines_amount AND header_discount <=> lines_discount)"
    )


def fiscal_number_reuse(lines: DataFrame) -> DataFrame:
    """Return fiscal numbers shared by multiple receipts and the sales lost by keeping only the first receipt."""
    receipts = (
        lines.filter(F.col("fiscal_doc").isNotNull())
        .groupBy("fiscal_doc", *RECEIPT_KEY)
        .agg(coalesce_zero(F.max("receipt_amount")).alias("amount"))
    )
    lost_sales = F.sum("amount") - F.min_by("amount", ascending_key(*RECEIPT_KEY))
    # Reuse is rare, so filter to the reused numbers before running the expensive distinct counts.
    reused_numbers = receipts.groupBy("fiscal_doc").count().filter(F.col("count") > 1)
    return (
        join_null_safe(receipts, reused_numbers, ["fiscal_doc"], "left_semi")
        .groupBy("fiscal_doc")
        .agg(
            F.count("*").alias("receipts"),
            F.count_distinct("shop").alias("shops"),
            F.count_distinct("oper_day").alias("days"),
            lost_sales.cast(MONEY_TOTAL).alias("lost_sales"),
        )
    )


def delivery_lateness(lines: DataFrame) -> DataFrame:
    """Count receipts by shop and ingestion lag, measured in days from the operating day to the first load.

    `arrived_share` is the cumulative share of the shop's receipts loaded within that lag, which indicates how
    long a daily report stays incomplete. `redelivered` counts the receipts that were loaded again later.
    """
    receipts = (
        lines.filter(F.col("oper_day").isNotNull())
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
    )
    shop_window = Window.partitionBy("shop")
    arrived_share = F.sum("receipts").over(shop_window.orderBy("days_late")) / F.sum(
        "receipts"
    ).over(shop_window)
    return (
        receipts.groupBy(
            "shop",
            F.datediff(extract_date("first_load"), "oper_day").alias("days_late"),
        )
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(F.col("last_load") > F.col("first_load")).alias("redelivered"),
        )
        .withColumn("arrived_share", arrived_share)
    )


def receipt_number_gaps(lines: DataFrame, block_bits: int = 16) -> DataFrame:
    """Return the ranges of missing receipt numbers between existing receipts in each till shift.

    Numbers are sorted within blocks of size `2 ** block_bits`, and blocks are then ordered by their bounds.
    This avoids sorting a heavily skewed shift in a single task.
    """
    blocks = (
        lines.filter(all_not_null(*_SHIFT_KEY, "receipt_no"))
        .groupBy(*_SHIFT_KEY, F.shiftright("receipt_no", block_bits).alias("block"))
        .agg(F.sort_array(F.collect_set("receipt_no")).alias("numbers"))
    )
    zipped_numbers = F.arrays_zip("numbers", F.slice("numbers", 2, F.size("numbers")))
    within_block_pairs = blocks.select(
        *_SHIFT_KEY, F.inline(zipped_numbers).alias("before", "after")
    )
    block_bounds = blocks.select(
        *_SHIFT_KEY,
        F.array_min("numbers").alias("after"),
        F.array_max("numbers").alias("last"),
    )
    prev_block_max = F.lag("last").over(
        Window.partitionBy(*_SHIFT_KEY).orderBy("after")
    )
    adjacent_pairs = within_block_pairs.union(
        block_bounds.select(*_SHIFT_KEY, prev_block_max.alias("before"), "after")
    )
    return adjacent_pairs.filter(F.col("before") + 1 < F.col("after")).select(
        *_SHIFT_KEY,
        (F.col("before") + 1).alias("gap_from"),
        (F.col("after") - 1).alias("gap_to"),
        F.try_subtract(F.col("after") - 1, "before").alias("missing"),
    )
