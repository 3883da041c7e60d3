"""The nightly close: merge new files from both feeds into the history tables and refresh the totals."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY, SHOP_DAY_KEY
from tillfold.functions.dates import wall_time_literal
from tillfold.jobs.history import (
    get_discount_history,
    get_line_history,
    merge_discount_files,
    merge_line_files,
)
from tillfold.jobs.restatement import ShopTotals
from tillfold.operators.joins import join_lookup
from tillfold.report.enrichment import align_discounts, enrich
from tillfold.report.totals import promo_day_totals
from tillfold.sinks.outputs import run_concurrently
from tillfold.sinks.scratch import materialize
from tillfold.sinks.stored import SHOP_BUCKETS, StoredTable
from tillfold.sources.feeds import Feed
from tillfold.sources.large_files import LargeFiles

_TOTALS_SCHEMA = """
    oper_day date, shop bigint, promo_name string, promo_sales decimal(28,2), promo_receipts bigint, last_run int
"""
_LOADED_FILES_SCHEMA = "feed string, file_id bigint, run int"


def get_promotion_totals(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of promotion totals per shop-day. `last_run` is the last run to update the shop-day, or 0."""
    return StoredTable(
        spark, f"{folder}/promo_day_totals", _TOTALS_SCHEMA, "oper_day", SHOP_BUCKETS
    )


def shop_totals(spark: SparkSession, folder: str) -> ShopTotals:
    """Return the store of daily shop turnover and its restatement log, populated once `keep_shop_totals` is used."""
    return ShopTotals(spark, f"{folder}/shop_day_totals")


def initialize_history(
    lines: DataFrame, discounts: DataFrame, dictionary: DataFrame, folder: str
) -> None:
    """Seed the line, discount and totals tables from previously loaded data, unless they are already initialized."""
    spark = lines.sparkSession
    totals = promo_day_totals(enrich(lines, discounts, dictionary)).withColumn(
        "last_run", F.lit(0)
    )
    steps = {
        "lines": partial(get_line_history(spark, folder).seed, lines),
        "discounts": partial(
            get_discount_history(spark, folder).seed, align_discounts(discounts)
        ),
        "totals": partial(get_promotion_totals(spark, folder).seed, totals),
    }
    run_concurrently(spark, steps)


def close_history(
    receipt_files: Feed,
    discount_files: Feed,
    dictionary: DataFrame,
    folder: str,
    cut_off: datetime | None = None,
    keep_shop_totals: bool = False,
) -> DataFrame:
    """Load unprocessed files, optionally only those received before `cut_off`, and return the stored totals.

    Every shop-day with a new line or discount is recomputed from both history tables, so it does not matter which
    feed delivers a receipt first. Files are marked as loaded last, so an interrupted run can safely be retried.
    `keep_shop_totals` initializes `shop_totals` from the full history; all later runs then update them incrementally.
    """
    spark = receipt_files.sparkSession
    file_log = StoredTable(spark, f"{folder}/loaded_files", _LOADED_FILES_SCHEMA)
    totals = get_promotion_totals(spark, folder)
    loaded_files = file_log.read()
    run_no = (loaded_files.agg(F.max("run")).first()[0] or 0) + 1

    def find_new_files(feed_name: str, files: Feed) -> tuple[Feed, DataFrame]:
        """Return the files to load and their entries for the loaded files log."""
        candidates = files.listing() if isinstance(files, LargeFiles) else files
        candidates = (
            candidates.filter(F.col("received_at") < wall_time_literal(cut_off))
            if cut_off
            else candidates
        )
        new_files = candidates.withColumn("feed", F.lit(feed_name)).join(
            loaded_files, ["feed", "file_id"], "left_anti"
        )
        return (
            files.only(new_files) if isinstance(files, LargeFiles) else new_files
        ), new_files.select("feed", "file_id")

    receipts, receipt_entries = find_new_files("receipts", receipt_files)
    discounts, discount_entries = find_new_files("discounts", discount_files)
    steps = {
        "lines": partial(merge_line_files, receipts, folder),
        "discounts": partial(
            merge_discount_files,
            discounts,
            folder,
            f"{folder}/refused_files/run={run_no}",
        ),
    }
    merged_keys = run_concurrently(spark, steps)
    affected_keys = materialize(
        merged_keys["lines"]
        .union(merged_keys["discounts"])
        .select(*SHOP_DAY_KEY)
        .distinct(),
        "shop-days",
    )

    def read_affected(history: StoredTable) -> DataFrame:
        return join_lookup(
            history.read_around(affected_keys),
            affected_keys,
            SHOP_DAY_KEY,
            LINE_KEY,
            "left_semi",
        )

    enriched = enrich(
        read_affected(get_line_history(spark, folder)),
        read_affected(get_discount_history(spark, folder)),
        dictionary,
    )
    turnover_store = shop_totals(spark, folder)
    if turnover_store.has_run():
        enriched = materialize(enriched, "enriched")
        turnover_store.restate(enriched, affected_keys)
    elif keep_shop_totals:
        full_history = enrich(
            get_line_history(spark, folder).read(),
            get_discount_history(spark, folder).read(),
            dictionary,
        )
        shop_days = (
            get_line_history(spark, folder).read().select(*SHOP_DAY_KEY).distinct()
        )
        turnover_store.restate(full_history, materialize(shop_days, "shop-days"))
    totals.replace_groups(
        affected_keys, promo_day_totals(enriched).withColumn("last_run", F.lit(run_no))
    )

    # Append a null sentinel row so that the run is recorded even if it found no new files.
    log_entries = receipt_entries.union(discount_entries)
    file_log.append(
        log_entries.union(spark.sql("SELECT NULL, NULL")).withColumn(
            "run", F.lit(run_no)
        )
    )
    return totals.read()
