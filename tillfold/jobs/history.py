"""Upsert new and corrected receipts into the receipt line and discount history tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.dates import parse_wall_time
from tillfold.functions.numbers import parse_money
from tillfold.functions.predicates import all_not_null
from tillfold.jobs.ingest import quarantine_purchases, report_refused_files
from tillfold.operators.joins import join_null_safe
from tillfold.sinks.outputs import run_concurrently
from tillfold.sinks.scratch import materialize
from tillfold.sinks.stored import SHOP_BUCKETS, StoredTable
from tillfold.sources import schemas
from tillfold.sources.feeds import Feed, read_discounts, read_receipt_lines
from tillfold.sources.layouts import (
    DISCOUNTS,
    RECEIPTS,
    Attribute,
    AttributeSource,
    FeedLayout,
)

_FULL_DISCOUNT_LAYOUT = DISCOUNTS.extended(
    Attribute("sale_time", "saletime", parse_wall_time, AttributeSource.EITHER),
    Attribute("discount_amount", "amount", parse_money),
)


def get_line_history(spark: SparkSession, folder: str) -> StoredTable:
    """Return the line history table, with all line columns plus `line_extras`. Use `seed` to load older lines."""
    schema = f"{schemas.RECEIPT_LINES}, line_extras array<string>"
    return StoredTable(spark, f"{folder}/lines", schema, "oper_day", SHOP_BUCKETS)


def get_discount_history(spark: SparkSession, folder: str) -> StoredTable:
    """Return the discount history table, which uses the same keys as the line history."""
    schema = f"{schemas.LINE_DISCOUNTS}, oper_day date"
    return StoredTable(spark, f"{folder}/discounts", schema, "oper_day", SHOP_BUCKETS)


def merge_receipts(
    receipt_files: Feed, folder: str, layout: FeedLayout = RECEIPTS
) -> DataFrame:
    """Merge receipt files into the line history and return the full history; see `merge_line_files`."""
    merge_line_files(receipt_files, folder, layout)
    return get_line_history(receipt_files.sparkSession, folder).read()


def merge_line_files(
    files: Feed, folder: str, layout: FeedLayout = RECEIPTS
) -> DataFrame:
    """Merge receipt files into the line history and return the keys of the upserted receipts.

    All stored lines of a receipt are replaced by those from the latest file that has lines for it, so a line
    omitted from a correction is deleted. Partitions with no incoming receipts are left unchanged. Malformed
    purchases and lines with an incomplete receipt key are quarantined.
    """
    spark = files.sparkSession
    parsed = read_receipt_lines(files, layout).parsed_once()
    typed_df = parsed.accepted.withColumn("date_commit", parse_wall_time("date_commit"))
    steps = {
        "merge": partial(_upsert_receipts, get_line_history(spark, folder), typed_df),
        "rejected": partial(
            _quarantine_unidentified, parsed.accepted, f"{folder}/rejected_lines"
        ),
        "damaged": partial(quarantine_purchases, parsed.rejected, folder),
    }
    return run_concurrently(spark, steps)["merge"]


def merge_discount_files(files: Feed, folder: str, refusals_path: str) -> DataFrame:
    """Merge discount files as in `merge_line_files`, listing malformed files at `refusals_path`."""
    spark = files.sparkSession
    parsed = read_discounts(files, _FULL_DISCOUNT_LAYOUT).parsed_once()
    steps = {
        "merge": partial(
            _upsert_receipts, get_discount_history(spark, folder), parsed.accepted
        ),
        "rejected": partial(
            _quarantine_unidentified, parsed.accepted, f"{folder}/rejected_discounts"
        ),
        "refused": partial(report_refused_files, parsed.rejected, refusals_path),
    }
    return run_concurrently(spark, steps)["merge"]


def _upsert_receipts(history: StoredTable, delivered: DataFrame) -> DataFrame:
    valid_df = delivered.filter(all_not_null(*RECEIPT_KEY))
    receipts = valid_df.groupBy(*RECEIPT_KEY).agg(
        F.max(F.struct("received_at", "file_id")).alias("file")
    )
    # Materialize because every step of the merge reuses these keys, as does the caller.
    receipts = materialize(receipts.select(*RECEIPT_KEY, "file.*"), "receipts")
    # Force a sort-merge join: the stored keys compress so well that the planner would broadcast far too many rows.
    latest_df = join_null_safe(
        valid_df, receipts.hint("merge"), receipts.columns, "left_semi"
    )
    history.replace_groups(
        receipts.select(*RECEIPT_KEY),
        latest_df.withColumnRenamed("received_at", "loaded_at"),
    )
    return receipts.select(*RECEIPT_KEY)


def _quarantine_unidentified(delivered: DataFrame, folder: str) -> None:
    rejected_df = delivered.filter(~all_not_null(*RECEIPT_KEY))
    StoredTable(delivered.sparkSession, folder, rejected_df.schema).append_new(
        rejected_df, ["file_id"]
    )
