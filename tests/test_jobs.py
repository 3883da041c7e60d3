"""End-to-end tests for batch job output, idempotency and failure recovery."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import plain_feeds as plain
from tests.awkward import write_tables
from tests.support import (
    dictionary,
    discounts,
    feed,
    list_parquet_files,
    journal,
    lines,
    table,
    values,
)
from tillfold.domain import RECEIPT_KEY
from tillfold.jobs import history, nightly, queries, reports
from tillfold.jobs.backfill import backfill_daily_summaries
from tillfold.jobs.journal import profile_journal, publish_calendar, refresh_dictionary
from tillfold.jobs.late_data import refresh_item_totals
from tillfold.jobs.promo_export import export_promotions, read_promotion
from tillfold.report import sql
from tillfold.report.rules import BY_CODE
from tillfold.sinks.stored import StoredTable
from tillfold.sources import schemas
from tillfold.sources.layouts import DISCOUNTS, RECEIPTS
from tillfold.sources.schemas import MissingColumnsError
from tillfold.sources.tables import Tables


def parse_reference_lines(data_dir):
    return [
        dict(
            zip(RECEIPTS.columns, row),
            date_commit=None,
            loaded_at=file["received_at"],
            file=file["file_id"],
        )
        for file in plain.files(data_dir, "receipt_feed")
        for row in plain.line_rows(file["xml_text"])
    ]


def write_reference_tables(
    data_dir: str, output_dir: Path, promo_rows: list[dict] | None = None
) -> str:
    """Write the lines and discounts parsed from the feeds to a data directory, along with a promo dictionary.

    If `promo_rows` is omitted, each promo code is used as its own name.
    """
    discount_rows = [
        {
            **dict(zip(DISCOUNTS.columns, row)),
            "sale_time": row[0] and row[0].isoformat(),
        }
        for file in plain.files(data_dir, "discount_feed")
        for row in plain.discount_rows(file["xml_text"])
    ]
    if promo_rows is None:
        keys = {(row["goods_code"], row["promo_code"]) for row in discount_rows}
        promo_rows = [
            {"goods_code": goods, "promo_code": code, "promo_name": code}
            for goods, code in keys
        ]
    tables = {
        "receipt_lines": parse_reference_lines(data_dir),
        "line_discounts": discount_rows,
        "promo_dictionary": promo_rows,
    }
    return write_tables(output_dir, tables)


def test_rerun_with_different_options_overwrites_report(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    inputs = (tables.receipt_files, tables.discount_files, str(tmp_path))
    reports.report_by_code(*inputs)
    detail_df = reports.report_by_code(
        *inputs, replace(BY_CODE, excluded=("J1",)), only_promoted=True
    )["detail"]
    assert values(detail_df.select("promo_code").distinct()) == [
        ("ROUND",),
        ("TICKET",),
    ]


def test_export_round_trips_arbitrary_promotion_names(spark, tmp_path):
    names = ["", "a/b=%c", "A", "a", "я" * 400]
    rows = [(name, None) for name in names] + [("A", "n+1"), (None, "percent")]
    exported_df = export_promotions(
        table("promo_name string, mechanic string", rows), str(tmp_path), ["n+1"]
    )
    assert exported_df.count() == len(names)
    for name in names:
        assert values(read_promotion(spark, str(tmp_path), name)) == [(name, None)]


def test_history_merge_matches_reference(spark, data_dir):
    receipt_versions = defaultdict(lambda: defaultdict(list))
    for line in parse_reference_lines(data_dir):
        receipt_key = tuple(line[name] for name in RECEIPT_KEY)
        if None not in receipt_key:
            receipt_versions[receipt_key][line["loaded_at"], line["file"]].append(line)
    existing_lines = pq.read_table(f"{data_dir}/receipt_lines.parquet").to_pylist()
    expected = [
        line
        for line in existing_lines
        if tuple(line[name] for name in RECEIPT_KEY) not in receipt_versions
    ]
    expected += [
        line for by_file in receipt_versions.values() for line in by_file[max(by_file)]
    ]

    merged_df = queries.receipt_history_merge(spark, data_dir)
    columns = merged_df.columns
    assert Counter(map(tuple, merged_df.collect())) == Counter(
        tuple(map(line.get, columns)) for line in expected
    )


def test_merge_returns_receipt_keys_without_rereading_feed(spark, tmp_path):
    prefix = '<purchase operDay="2025-03-03" shop="1" cash="1" shift="1" number="{}"><positions>'
    files_df = feed(
        *[
            f'{prefix.format(number)}<position order="1"/></positions></purchase>'
            for number in (1, 1, "")
        ]
    )
    merged_df = history.merge_line_files(files_df, str(tmp_path))
    assert values(merged_df) == [(date(2025, 3, 3), 1, 1, 1, 1)]
    assert not any("tillfold-feed" in path for path in merged_df.inputFiles())
    assert history.get_line_history(spark, str(tmp_path)).read().count() == 1


def test_correction_replaces_whole_receipt_without_rewriting_other_partitions(
    spark, tmp_path
):
    history.get_line_history(spark, str(tmp_path)).seed(
        lines({}, {"line_no": 2}, {"oper_day": "2025-03-04"})
    )
    other_partition_files = list_parquet_files(
        tmp_path / "lines" / "rows" / "oper_day=2025-03-04"
    )
    correction_df = feed(
        '<purchase operDay="2025-03-03" shop="1" cash="1" shift="1" number="1"><positions>'
        '<position order="3" dateCommit="2025-03-03T10:00:00.000+05:00"/><position shop=""/></positions></purchase>'
    )
    for _ in range(2):
        merged_df = history.merge_receipts(correction_df, str(tmp_path))
        assert values(merged_df, "oper_day", "line_no", "date_commit") == [
            (date(2025, 3, 3), 3, datetime(2025, 3, 3, 10)),
            (date(2025, 3, 4), 1, None),
        ]
    assert (
        list_parquet_files(tmp_path / "lines" / "rows" / "oper_day=2025-03-04")
        == other_partition_files
    )
    assert spark.read.parquet(f"{tmp_path}/rejected_lines/rows").count() == 1


@pytest.fixture
def stop_before_recording(monkeypatch):
    """Return a runner that interrupts a job after it writes its rows but before it records its progress."""

    def raise_interrupted(*_):
        raise InterruptedError

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "append", raise_interrupted)
            job()

    return run


def test_backfill_resumes_and_overwrites_uncommitted_day(
    tmp_path, stop_before_recording
):
    days = ["2025-03-01", "2025-03-02", "2025-03-03", None]
    lines_df = lines(*[{"oper_day": day, "line_amount": 5} for day in days])
    inputs = (lines_df, discounts(), dictionary(), str(tmp_path))
    assert values(
        backfill_daily_summaries(*inputs, before=date(2025, 3, 2)), "sales", "attempt"
    ) == [(5, 1)]
    first_day_files = list_parquet_files(tmp_path / "summaries")

    stop_before_recording(lambda: backfill_daily_summaries(*inputs, days_per_step=1))
    for _ in range(2):
        summaries_df = backfill_daily_summaries(*inputs)
        assert [
            row[1:] for row in values(summaries_df, "oper_day", "sales", "attempt")
        ] == [(5, 1), *[(5, 3)] * 3]
    assert first_day_files <= list_parquet_files(tmp_path / "summaries")


def test_late_rows_refresh_only_affected_shop_days(tmp_path, stop_before_recording):
    late_fields = {"loaded_at": "2025-03-20 03:00"}
    initial_rows = [
        {"line_amount": 1},
        {"shop": 2, "line_amount": 2},
        {"oper_day": "2025-03-02", "line_amount": 4},
    ]
    dictionary_df = dictionary((100, "ROUND", "Rounding", None, None))
    refresh_item_totals(lines(*initial_rows), discounts(), dictionary_df, str(tmp_path))

    lines_df = lines(*initial_rows, {**late_fields, "line_no": 2, "line_amount": 8})
    rounding_df = discounts(
        {**late_fields, "sale_time": "2025-03-02 12:00", "promo_code": "ROUND"}
    )
    stop_before_recording(
        lambda: refresh_item_totals(lines_df, rounding_df, dictionary_df, str(tmp_path))
    )
    for _ in range(2):
        totals_df = refresh_item_totals(
            lines_df, rounding_df, dictionary_df, str(tmp_path)
        )
        assert values(totals_df, "shop", "item_sales", "refreshed") == [
            (1, 9, True),
            (2, 2, False),
        ]


def test_nightly_totals_update_regardless_of_feed_arrival_order(
    spark, tmp_path, stop_before_recording
):
    def make_feed_file(day, content):
        header = 'operDay="2025-03-03" saletime="2025-03-03T10:00" shop="2" cash="1" shift="1" number="1"'
        return (
            day,
            f"{day}.xml",
            datetime(2025, 4, day),
            f"<purchase {header}>{content}</purchase>",
        )

    sale = '<positions><position order="1" goodsCode="100" amount="{}"/></positions>'
    discount = '<discount positionId="1" goodCode="100" AdvertActExternalCode="{}"/><discount shop=""/>'
    receipt_files = table(
        schemas.FEED_FILES,
        [make_feed_file(2, sale.format(7)), make_feed_file(3, sale.format(8))],
    )
    discount_files = table(
        schemas.FEED_FILES,
        [
            make_feed_file(1, discount.format("A")),
            make_feed_file(5, discount.format("B")),
        ],
    )
    dictionary_df = dictionary(
        (100, "A", "Fair", None, None), (100, "B", "Sale", None, None)
    )
    nightly.initialize_history(
        lines({"line_amount": 5}),
        discounts({"promo_code": "A"}),
        dictionary_df,
        str(tmp_path),
    )

    def run_nightly(day):
        totals_df = nightly.close_history(
            receipt_files,
            discount_files,
            dictionary_df,
            str(tmp_path),
            datetime(2025, 4, day),
        )
        return values(totals_df, "shop", "promo_name", "promo_sales", "last_run")

    assert run_nightly(2) == [(1, "Fair", 5, 0)]
    stop_before_recording(lambda: run_nightly(4))
    assert run_nightly(4) == [(1, "Fair", 5, 0), (2, "Fair", 8, 2)]
    assert run_nightly(9) == run_nightly(9) == [(1, "Fair", 5, 0), (2, "Sale", 8, 3)]
    assert spark.read.parquet(f"{tmp_path}/rejected_discounts/rows").count() == 2


def test_merge_stores_extra_attributes_and_defaults_existing_lines_to_empty(
    spark, tmp_path
):
    history.get_line_history(spark, str(tmp_path)).seed(lines({}))
    header = 'operDay="03/03/2025" shop="1" cash="1" shift="1" number="2"'
    files_df = feed(
        f'<purchase {header} other="x"><positions><position lot="a&amp;b" Lot=""/></positions></purchase>'
    )
    merged_df = history.merge_receipts(
        files_df, str(tmp_path), RECEIPTS.adapted("dd/MM/yyyy", keep_extras=True)
    )
    assert values(merged_df, "receipt_no", "line_extras") == [
        (1, []),
        (2, ["Lot=", "lot=a&b"]),
    ]


def test_dictionary_refresh_is_idempotent(tmp_path):
    dictionary_df = dictionary(
        (1, "J", None, "n+1", "typed"), (1, "J", None, "percent", None)
    )
    journal_df = journal(
        *[
            {"item_id": item, "project_name": "Fair", "item_name": "planned"}
            for item in (1, 2)
        ]
    )
    expected = [(1, "J", "Fair", "n+1", "typed"), (2, "J", "Fair", None, "planned")]
    for actions in (["updated", "inserted"], ["kept", "kept"]):
        refreshed_df = refresh_dictionary(dictionary_df, journal_df, str(tmp_path))
        assert values(refreshed_df) == [
            (*entry, action) for entry, action in zip(expected, actions)
        ]


def test_profile_sample_includes_all_columns(tmp_path):
    journal_df = journal({}, {})
    assert profile_journal(journal_df, str(tmp_path))["sample"].columns == [
        "sample_no",
        *journal_df.columns,
        "in_preview",
    ]


def test_calendar_reports_missing_column_before_writing(tmp_path):
    with pytest.raises(MissingColumnsError, match="placement"):
        publish_calendar(
            journal({}).drop("placement"), str(tmp_path), date(2025, 4, 29)
        )
    assert not list_parquet_files(tmp_path)
