"""Batch job entry points that run on a data folder.

Each job writes to `folder`, or by default to a scratch folder that lasts for the Spark application's lifetime,
and returns the output read back from there. Incremental jobs replay the historical data over several runs.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY, RECEIPT_KEY, SHOP_DAY_KEY
from tillfold.functions.dates import ISO_DATE_FORMAT, run_stamp, wall_time_literal
from tillfold.functions.numbers import sum_money
from tillfold.jobs import history, ingest, journal, nightly, reports
from tillfold.jobs.archive import DeliveryArchive
from tillfold.jobs.backfill import backfill_daily_summaries
from tillfold.jobs.colocated import ColocatedSales
from tillfold.jobs.erasure import STORE_NAMES, CardStores
from tillfold.jobs.late_data import refresh_item_totals
from tillfold.jobs.periods import DailySummaryStore
from tillfold.jobs.promo_export import export_promotions
from tillfold.jobs.restatement import ShopTotals
from tillfold.operators.joins import join_null_safe
from tillfold.plans.profiling import JOURNAL_ORDER
from tillfold.plans.queries import REPORT_DATE
from tillfold.report.detail import build_detail_report
from tillfold.report.enrichment import enrich, filter_excluded_promotions
from tillfold.report.queries import enriched_lines
from tillfold.report.rules import BY_CODE
from tillfold.report.summaries import product_summary, promo_summary, shop_summary
from tillfold.sinks.outputs import publish_shops, write_by_shop
from tillfold.sinks.scratch import materialize, create_scratch_folder
from tillfold.sources.feeds import read_receipt_lines
from tillfold.sources.layouts import RECEIPT_HEADERS
from tillfold.sources.tables import Tables

# Column headings expected by the report's users: date, shop, and total item sales in roubles.
DISPLAY_HEADINGS = {
    "detail": {
        "oper_day": "Дата",
        "shop": "Магазин",
        "item_sales": "Итого проданного товара, руб",
    }
}

_SHEET_AMOUNT_COLUMNS = {
    "all_shops": "line_amount",
    "shops": "line_amount",
}


def promo_report_by_name(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the main report on both XML feeds and the promotion dictionary; return its detail table."""
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "report")
    inputs = (tables.receipt_files, tables.discount_files, tables.dictionary)
    return reports.report_by_name(*inputs, folder, run_date)["detail"]


def promo_report_by_code(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the report by promotion code on both XML feeds; return its detail table."""
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "report")
    return reports.report_by_code(tables.receipt_files, tables.discount_files, folder)[
        "detail"
    ]


def recovered_sales_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the main report with lines recovered from malformed receipts; return the recovered sales per promotion."""
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "report")
    inputs = (
        tables.receipt_files,
        tables.discount_files,
        tables.dictionary,
        folder,
        run_date,
    )
    return reports.report_by_name(*inputs, options=reports.FeedOptions(recover=True))[
        "recovered_sales"
    ]


def feed_drift_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    day_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Run the report by code; return its joined rows with any undeclared XML attributes (schema drift)."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables.receipt_files,
        tables.discount_files,
        folder or create_scratch_folder(spark, "report"),
    )
    joined_df = reports.report_by_code(
        *inputs, options=reports.FeedOptions(day_format, keep_extras=True)
    )["joined"]
    output_columns = (
        *LINE_KEY,
        "line_amount",
        "promo_code",
        "line_extras",
        "discount_extras",
    )
    return filter_excluded_promotions(joined_df, BY_CODE).select(*output_columns)


def receipt_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the receipt files, skipping malformed receipts; return the typed lines."""
    folder = folder or create_scratch_folder(spark, "ingest")
    return ingest.ingest_receipts(Tables(spark, data_dir).receipt_files, folder)


def receipt_feed_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine each malformed receipt with its source location and raw text, so it can be fixed and resent."""
    rejected_df = read_receipt_lines(
        Tables(spark, data_dir).receipt_files, RECEIPT_HEADERS
    ).rejected
    return ingest.quarantine_purchases(
        rejected_df, folder or create_scratch_folder(spark, "ingest")
    )


def receipt_feed_strict_read(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest receipt headers from fully well-formed files only, including receipts with no lines."""
    folder = folder or create_scratch_folder(spark, "ingest")
    return ingest.ingest_receipt_headers(Tables(spark, data_dir).receipt_files, folder)


def discount_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the discount files, rejecting malformed ones; return the discounts with the line key columns."""
    folder = folder or create_scratch_folder(spark, "ingest")
    return ingest.ingest_discounts(Tables(spark, data_dir).discount_files, folder)


def receipt_history_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the receipt files into a history table seeded with the loaded lines; return its main columns."""
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "history")
    history.get_line_history(spark, folder).seed(tables.lines)
    return history.merge_receipts(tables.receipt_files, folder).select(
        *RECEIPT_KEY,
        "fiscal_doc",
        "receipt_amount",
        "line_no",
        "goods_code",
        "line_qty",
        "line_amount",
        "loaded_at",
    )


def nightly_history_close(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_cut_off: datetime = datetime(2025, 4, 22),
) -> DataFrame:
    """Merge both feeds into the loaded history in two nightly runs; return the stored promotion totals."""
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "history")
    nightly.initialize_history(
        tables.lines, tables.discounts, tables.dictionary, folder
    )
    inputs = (tables.receipt_files, tables.discount_files, tables.dictionary, folder)
    nightly.close_history(*inputs, cut_off=first_cut_off)
    return nightly.close_history(*inputs)


def promo_split_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the promoted lines so each promotion can be read separately; return totals per promotion."""
    exported_df = export_promotions(
        enriched_lines(spark, data_dir),
        folder or create_scratch_folder(spark, "promos"),
    )
    return exported_df.groupBy("promo_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("shop").alias("shops"),
        F.count_distinct("goods_code").alias("goods"),
        sum_money("line_amount").alias("sales"),
    )


def journal_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the journal's column profile together with a sample; return the profile."""
    folder = folder or create_scratch_folder(spark, "profile")
    return journal.profile_journal(Tables(spark, data_dir).journal, folder)["profile"]


def journal_head_sample(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the journal's first 5,000 rows as a working sample; return their identifying columns."""
    folder = folder or create_scratch_folder(spark, "sample")
    sample_df = journal.save_journal_sample(Tables(spark, data_dir).journal, folder)
    return sample_df.select("sample_no", *JOURNAL_ORDER, "in_preview")


def journal_plan_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the planning export into its five levels; return every record with its version and conflicts."""
    return journal.split_journal(
        Tables(spark, data_dir).journal, folder or create_scratch_folder(spark, "plan")
    )


def promo_calendar_publish(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish the five promotion calendar tables; return an index of them by project."""
    folder = folder or create_scratch_folder(spark, "calendar")
    return journal.build_calendar_index(
        journal.publish_calendar(Tables(spark, data_dir).journal, folder, as_of)
    )


def dictionary_refresh_from_journal(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert missing keys and names from the journal into the stored, deduplicated dictionary; return it."""
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "dictionary")
    return journal.refresh_dictionary(tables.dictionary, tables.journal, folder)


def daily_report_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pause_before: date = date(2025, 3, 17),
) -> DataFrame:
    """Backfill the daily promotion summaries in two attempts, the second resuming the first; return them all."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables.lines,
        tables.discounts,
        tables.dictionary,
        folder or create_scratch_folder(spark, "backfill"),
    )
    backfill_daily_summaries(*inputs, before=pause_before)
    return backfill_daily_summaries(*inputs)


def late_data_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_run_date: date = date(2025, 4, 7),
) -> DataFrame:
    """Store item totals as of an earlier date, refresh them with late-arriving data, and return them."""
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "totals")
    refresh_item_totals(
        *_filter_sales_by_load_time(tables, None, first_run_date),
        tables.dictionary,
        folder,
    )
    return refresh_item_totals(
        tables.lines, tables.discounts, tables.dictionary, folder
    )


def shop_totals_restatement(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_load_start: date = date(2025, 3, 17),
    second_load_start: date = date(2025, 4, 7),
) -> DataFrame:
    """Update shop totals in two incremental runs and a backfill of older deliveries; return the change log."""
    tables = Tables(spark, data_dir)
    totals_store = ShopTotals(spark, folder or create_scratch_folder(spark, "turnover"))
    for since, before in (
        (first_load_start, second_load_start),
        (second_load_start, None),
        (None, first_load_start),
    ):
        totals_store.take(
            *_filter_sales_by_load_time(tables, since, before), tables.dictionary
        )
    return totals_store.change_log()


def promo_period_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store daily summaries and roll them up into weekly, four-week, monthly and all-time totals."""
    summary_store = DailySummaryStore(
        spark, folder or create_scratch_folder(spark, "days")
    )
    summary_store.store(enriched_lines(spark, data_dir))
    return summary_store.calendar_summary()


def colocated_enriched_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store lines and discounts in matching buckets; return the enriched lines, joined without a shuffle."""
    tables = Tables(spark, data_dir)
    sales_store = ColocatedSales(
        spark, folder or create_scratch_folder(spark, "buckets")
    )
    sales_store.put_days(tables.lines, tables.discounts)
    return filter_excluded_promotions(sales_store.named(tables.dictionary))


def history_as_of_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_boundaries: Sequence[date] = (date(2025, 3, 17), date(2025, 4, 7)),
    as_of_dates: Sequence[date] = (
        date(2025, 3, 31),
        date(2025, 4, 7),
        date(2025, 5, 1),
    ),
) -> DataFrame:
    """Archive all deliveries, compact up to the earliest as-of date, and return shop-day totals as of each date."""
    tables = Tables(spark, data_dir)
    archive = DeliveryArchive(spark, folder or create_scratch_folder(spark, "archive"))
    for since, before in pairwise([None, *load_boundaries, None]):
        archive.load(
            *_filter_sales_by_load_time(tables, since, before), name=f"since {since}"
        )
    archive.compact(min(as_of_dates))
    join_keys = ("as_of", *SHOP_DAY_KEY)
    counts_df = archive.row_counts("lines", SHOP_DAY_KEY, as_of_dates)
    counts_df = counts_df.select(
        *join_keys, F.col("shown_rows").alias("line_rows"), "stored_rows"
    )

    def compute_totals_as_of(as_of_date: date) -> DataFrame:
        totals = enrich(*archive.as_of(as_of_date), tables.dictionary).groupBy(
            *SHOP_DAY_KEY
        )
        totals = totals.agg(
            F.count("*").alias("report_rows"), sum_money("line_amount").alias("sales")
        )
        return totals.withColumn("as_of", F.lit(as_of_date))

    totals_df = reduce(
        DataFrame.union, map(compute_totals_as_of, dict.fromkeys(as_of_dates))
    )
    return join_null_safe(counts_df, totals_df, join_keys, "left").fillna(
        0, ["report_rows", "sales"]
    )


def dormant_card_erasure(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: date = date(2025, 4, 21),
) -> DataFrame:
    """Store discounts, card scans and raw XML, then erase dormant cards; return erased and remaining counts."""
    tables = Tables(spark, data_dir)
    keys = ("store", "load_day")
    stores = CardStores(spark, folder or create_scratch_folder(spark, "cards"))
    stores.add({name: tables.read(name) for name in STORE_NAMES})
    stores.erase_dormant(cut_off)
    erased_counts_df = (
        stores.record().groupBy(*keys).agg(F.sum("erased").alias("erased"))
    )
    return join_null_safe(erased_counts_df, stores.contents(), keys, "left").fillna(
        0, ["row_count", "mentions", "cards"]
    )


def _filter_by_load_time(
    df: DataFrame, since: date | None, before: date | None
) -> DataFrame:
    df = df.filter(F.col("loaded_at") >= wall_time_literal(since)) if since else df
    return df.filter(F.col("loaded_at") < wall_time_literal(before)) if before else df


def _filter_sales_by_load_time(
    tables: Tables, since: date | None, before: date | None
) -> list[DataFrame]:
    return [
        _filter_by_load_time(df, since, before)
        for df in (tables.lines, tables.discounts)
    ]
