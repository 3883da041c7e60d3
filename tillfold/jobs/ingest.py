"""Ingest the feeds and the journal export into typed tables, recording any input that fails to parse."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillfold.sinks.outputs import run_concurrently, write_table
from tillfold.sinks.stored import StoredTable
from tillfold.sources.exports import read_promo_journal
from tillfold.sources.feeds import (
    Feed,
    FeedReading,
    read_discounts,
    read_receipt_headers,
    read_receipt_lines,
)
from tillfold.sources.layouts import DISCOUNTS, RECEIPT_HEADERS, RECEIPTS, FeedLayout

log = logging.getLogger(__name__)


class RejectedFilesError(RuntimeError):
    """Raised when one or more input files are not well-formed XML."""


def quarantine_purchases(damaged: DataFrame, folder: str) -> DataFrame:
    """Idempotently append malformed purchases to the quarantine table and return the full table."""
    quarantine = StoredTable(
        damaged.sparkSession, f"{folder}/damaged_purchases", damaged.schema
    )
    quarantine.append_new(damaged, ("file_id", "purchase_no"))
    return quarantine.read()


def report_rejected_files(errors: DataFrame, path: str, fail: bool = False) -> None:
    """Log an error, or raise if `fail` is set, when the error table at `path` lists any rejected files."""
    first_error = errors.first()
    if first_error:
        message = f"{errors.count()} file(s) refused, such as {first_error.file_name}: {first_error.reason}. See {path}"
        if fail:
            raise RejectedFilesError(message)
        log.error(message)


def report_refused_files(
    refused: DataFrame, path: str, fail: bool = False
) -> DataFrame:
    """Write rejected files and reasons to an error table. If there are any, log an error, or raise if `fail` is set."""
    errors = write_table(refused, path)
    report_rejected_files(errors, path, fail)
    return errors


def ingest_receipts(
    files: Feed, folder: str, layout: FeedLayout = RECEIPTS
) -> DataFrame:
    """Write and return the typed lines from receipt files. Malformed purchases are quarantined."""
    parsed = read_receipt_lines(files, layout).parsed_once()
    steps = {
        "lines": partial(
            write_table, parsed.accepted.drop("received_at"), f"{folder}/lines"
        ),
        "quarantine": partial(quarantine_purchases, parsed.rejected, folder),
    }
    return run_concurrently(files.sparkSession, steps)["lines"]


def _ingest_strict(
    parsed: FeedReading, folder: str, table_name: str, fail_on_refusal: bool
) -> DataFrame:
    parsed = parsed.parsed_once()
    report_refused_files(
        parsed.rejected, f"{folder}/{table_name}_refused_files", fail_on_refusal
    )
    return write_table(parsed.accepted.drop("received_at"), f"{folder}/{table_name}")


def ingest_receipt_headers(
    files: Feed,
    folder: str,
    layout: FeedLayout = RECEIPT_HEADERS,
    fail_on_refusal: bool = False,
) -> DataFrame:
    """Write and return the headers from fully well-formed receipt files. Other files are reported as rejected."""
    return _ingest_strict(
        read_receipt_headers(files, layout), folder, "headers", fail_on_refusal
    )


def ingest_discounts(
    files: Feed,
    folder: str,
    layout: FeedLayout = DISCOUNTS,
    fail_on_refusal: bool = False,
) -> DataFrame:
    """Write and return the typed discounts from well-formed discount files. Other files are reported as rejected."""
    return _ingest_strict(
        read_discounts(files, layout), folder, "discounts", fail_on_refusal
    )


def ingest_journal(spark: SparkSession, export_path: str, folder: str) -> DataFrame:
    """Write the journal's CSV export as a typed table with all its columns and return it."""
    return write_table(read_promo_journal(spark, export_path), f"{folder}/journal")
