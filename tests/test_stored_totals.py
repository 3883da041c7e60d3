"""Tests that incrementally updated totals and rollups of stored aggregates match a full recompute."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    dictionary,
    discounts,
    list_parquet_files,
    lines,
    get_executed_plan,
    settings,
    stopping,
    table,
    values,
)
from tillfold.jobs import nightly
from tillfold.jobs.colocated import ColocatedSales
from tillfold.jobs.periods import DailySummaryStore
from tillfold.jobs.restatement import ShopTotals
from tillfold.report.enrichment import enrich
from tillfold.report.queries import enriched_lines
from tillfold.report.rules import BY_NAME
from tillfold.report.summaries import promo_summary
from tillfold.report.totals import shop_day_totals
from tillfold.sinks.commits import CommitLog
from tillfold.sinks.stored import StoredTable
from tillfold.sources import schemas
from tillfold.sources.tables import Tables

SUNDAY, MONDAY, TUESDAY = (date(2025, 3, day) for day in (2, 3, 4))
ROUNDING_ENTRY = (100, "ROUND", "Rounding", None, None)


def test_fiscal_doc_is_reassigned_to_late_earlier_receipt_and_restored_after_late_rounding(
    spark, tmp_path
):
    store = ShopTotals(spark, str(tmp_path))
    dictionary_df = dictionary(ROUNDING_ENTRY)
    monday_rows = [
        {"fiscal_doc": "7", "receipt_amount": 10},
        {"receipt_no": 2, "receipt_amount": 1},
    ]
    sunday_df = lines(
        {"oper_day": SUNDAY, "shop": 2, "fiscal_doc": "7", "receipt_amount": 20}
    )
    rounding_df = discounts(
        {"sale_time": "2025-03-02 12:00", "shop": 2, "promo_code": "ROUND"}
    )
    store.take(lines(*monday_rows), discounts(), dictionary_df)
    with stopping(CommitLog, "add"):
        store.take(sunday_df, discounts(), dictionary_df)
    assert values(store.totals()) == [(1, MONDAY, 11, 1)]
    store.take(sunday_df, discounts(), dictionary_df)
    with stopping(StoredTable, "_publish"):
        store.take(lines(), rounding_df, dictionary_df)
    store.take(lines(), rounding_df, dictionary_df)

    assert values(store.totals()) == [(1, MONDAY, 11, 1)]
    assert values(store.change_log()) == [
        (1, 1, MONDAY, "insert", 11, 1, None, None, False),
        (2, 1, MONDAY, "update", 1, 0, 11, 1, True),
        (2, 2, SUNDAY, "insert", 20, 1, None, None, False),
        (3, 1, MONDAY, "update", 11, 1, 1, 0, True),
        (3, 2, SUNDAY, "delete", None, None, 20, 1, False),
    ]


def test_incremental_totals_match_full_recompute_for_out_of_order_rows(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    store = ShopTotals(spark, str(tmp_path))
    for bucket in (0, 1):
        batch_dfs = [
            df.filter(F.pmod(F.xxhash64("*"), F.lit(2)) == bucket)
            for df in (tables.lines, tables.discounts)
        ]
        store.take(*batch_dfs, tables.dictionary)
    assert_same_table(
        store.totals().toArrow(),
        shop_day_totals(enriched_lines(spark, awkward_dir)).toArrow(),
    )

    files_before = list_parquet_files(tmp_path / "totals")
    store.take(lines(), discounts(), tables.dictionary)
    assert (
        list_parquet_files(tmp_path / "totals") == files_before
        and store.change_log().filter("run_no = 3").isEmpty()
    )


def test_nightly_close_reassigns_fiscal_doc_released_by_correction(spark, tmp_path):
    header = 'operDay="2025-03-03" shop="1" cash="1" shift="1" number="1" fiscalDocNum="8" amount="15"'
    correction_xml = f"<purchase {header}><positions><position/></positions></purchase>"
    feed_dfs = table(
        schemas.FEED_FILES, [(1, "1.xml", "2025-04-02", correction_xml)]
    ), table(schemas.FEED_FILES, [])
    base_row = {"fiscal_doc": "7", "receipt_amount": 10}
    lines_df = lines(base_row, base_row | {"oper_day": TUESDAY, "receipt_amount": 20})
    nightly.initialize_history(lines_df, discounts(), dictionary(), str(tmp_path))
    nightly.close_history(
        *feed_dfs,
        dictionary(),
        str(tmp_path),
        datetime(2025, 4, 1),
        keep_shop_totals=True,
    )
    nightly.close_history(*feed_dfs, dictionary(), str(tmp_path))
    change_log_df = nightly.shop_totals(spark, str(tmp_path)).change_log()
    assert values(
        change_log_df, "run_no", "oper_day", "change", "shop_sales", "indirect"
    ) == [
        (1, MONDAY, "insert", 10, False),
        (2, MONDAY, "update", 15, False),
        (2, TUESDAY, "insert", 20, True),
    ]


def test_summary_store_overwrites_only_given_days_and_counts_distinct_across_bitmaps(
    spark, tmp_path
):
    def make_enriched_lines(day, start, end):
        fiscal_docs_df = spark.range(start, end).selectExpr("string(id) AS fiscal_doc")
        return (
            enrich(lines({"oper_day": day}), discounts(), dictionary())
            .drop("fiscal_doc")
            .crossJoin(fiscal_docs_df)
        )

    summaries = DailySummaryStore(spark, str(tmp_path))
    summaries.store(
        make_enriched_lines(SUNDAY, 0, 40_000)
        .union(make_enriched_lines(MONDAY, -9, 0))
        .union(make_enriched_lines(TUESDAY, -99, 0))
    )
    sunday_files = list_parquet_files(
        tmp_path / "summaries" / "rows" / f"oper_day={SUNDAY}"
    )
    summaries.store(make_enriched_lines(MONDAY, 30_000, 70_000), days=[MONDAY, TUESDAY])
    assert values(summaries.promo_summary(), "receipts") == [(70_000,)]
    assert values(summaries.promo_summary(first_day=MONDAY), "receipts") == [(40_000,)]
    assert sunday_files and sunday_files <= list_parquet_files(
        tmp_path / "summaries" / "rows"
    )
    with pytest.raises(ValueError, match="tell receipts apart"):
        DailySummaryStore(spark, str(tmp_path), BY_NAME.corrected()).store(
            make_enriched_lines(MONDAY, 0, 1)
        )


def test_summary_stores_receipts_sparsely_and_counts_each_once_per_period(
    spark, tmp_path
):
    days = ("2025-03-30", "2025-03-31", "2025-04-01", None)
    lines_df = lines(
        *[{"oper_day": day, "fiscal_doc": "7", "line_amount": 1} for day in days]
    )
    summaries = DailySummaryStore(spark, str(tmp_path))
    summaries.store(enrich(lines_df, discounts(), dictionary()))
    stored_df = spark.read.parquet(str(tmp_path / "summaries" / "rows"))
    assert [len(receipts) for (receipts,) in values(stored_df, "receipts")] == [1] * 4
    summary_df = summaries.calendar_summary()
    assert set(values(summary_df, "receipts")) == {(1,)}
    assert values(summary_df.filter("period <> 'four_weeks'"), "period", "sales") == [
        ("all", 4),
        ("month", 1),
        ("month", 2),
        ("week", 1),
        ("week", 2),
    ]


def test_colocated_sales_overwrite_only_given_days_and_join_without_shuffle(
    spark, tmp_path
):
    sales = ColocatedSales(spark, str(tmp_path))
    discounts_df = discounts(
        {"promo_code": "A"}, {"sale_time": None, "promo_code": "B"}
    )
    sales.put_days(
        lines({"line_amount": 1}, {"oper_day": None}, {"oper_day": SUNDAY}),
        discounts_df,
        buckets=5,
    )
    sales.put_days(lines({"line_amount": 2}), discounts(), buckets=7)
    # Drop the catalog entries to simulate a new session that only has the tables' directory.
    for catalog_table in spark.catalog.listTables(pattern="tillfold_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = ColocatedSales(spark, str(tmp_path)).joined([MONDAY, None])
        assert (
            "Exchange" not in get_executed_plan(joined_df)
            and get_executed_plan(joined_df).count("SelectedBucketsCount: 5 out of 5")
            == 2
        )
        assert values(joined_df, "oper_day", "line_amount", "promo_code") == [
            (MONDAY, 2, "A"),
            (None, None, "B"),
        ]
