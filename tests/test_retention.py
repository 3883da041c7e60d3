"""Compaction and erasure physically delete the targeted data and nothing else. All card numbers are synthetic."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    discounts,
    list_parquet_files,
    lines,
    get_executed_plan,
    stopping,
    table,
    values,
)
from tillfold.jobs.archive import RetentionHorizonError, DeliveryArchive
from tillfold.jobs.erasure import CardStores
from tillfold.sinks import days
from tillfold.sinks.commits import CommitLog
from tillfold.sinks.days import DayPartitionedTable
from tillfold.sinks.scratch import materialize
from tillfold.sources import schemas

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
OLD = "2025-03-01 03:00"
RECENT = "2025-04-21 00:00"
CUT_OFF = date(2025, 4, 21)
TRUNCATED_XML_TEMPLATE = """<a card-number="{}"/><b card-number = '{}' old-card-number="x" card-number="kept">я card-number="c"""


@pytest.fixture
def stored(spark, tmp_path):
    day_table = DayPartitionedTable(spark, str(tmp_path), "day")
    day_table.append(
        table(
            "day date, value int", [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 3), (None, 5)]
        )
    )
    return day_table


def keep_even(rows):
    return rows.filter("value % 2 = 0")


def read_values_on_disk(directory, column):
    """Return the column's sorted values from all Parquet files, including files that are no longer referenced."""
    return sorted(
        value
        for path in list_parquet_files(directory)
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    )


@pytest.mark.parametrize(
    ("owner", "step", "calls", "left"),
    [(CommitLog, "add", 0, [1, 2, 3, 5]), (days, "save", 1, [2, 3])],
)
def test_interrupted_rewrite_is_atomic_and_retryable(
    stored, tmp_path, owner, step, calls, left
):
    tuesday_files = list_parquet_files(tmp_path / "rows" / f"day={TUESDAY}")
    with stopping(owner, step, calls):
        stored.rewrite([MONDAY, None], keep_even)
    if owner is days:
        # Simulate a failure partway through overwriting this partition.
        shutil.rmtree(tmp_path / "rows" / f"day={MONDAY}")
    assert values(stored.read(), "value") == list(zip(left))

    stored.rewrite([MONDAY, None] if owner is CommitLog else [], keep_even)
    assert read_values_on_disk(tmp_path, "value") == [2, 3]
    assert tuesday_files <= list_parquet_files(tmp_path) and values(stored.read()) == [
        (MONDAY, 2),
        (TUESDAY, 3),
    ]


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(stored):
    stored.append(table("note string, day date", [("new", MONDAY)]))
    assert values(stored.read().filter(F.col("day") == MONDAY), "value", "note") == [
        (1, None),
        (2, None),
        (None, "new"),
    ]
    with pytest.raises(TypeError, match="value"):
        stored.append(table("day date, value string", []))


def test_fragmented_partitions_are_found_without_reading_data_files(stored, tmp_path):
    stored.append(table("day date, value int", [(MONDAY, 6), (None, 7)]))
    for path in list_parquet_files(tmp_path):
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    assert stored.fragmented_days() == {MONDAY, None}


def test_superseded_deliveries_are_computed_once_for_compaction_and_as_of_reads(
    spark, tmp_path, monkeypatch
):
    def get_amounts_as_of(day):
        return values(archive.as_of(date(2025, 3, day))[0], "line_amount")

    def materialize_spy(rows, label):
        calls.append(label)
        return materialize(rows, label)

    archive = DeliveryArchive(spark, str(tmp_path))
    calls = []
    monkeypatch.setattr("tillfold.jobs.archive.materialize", materialize_spy)
    versions = [
        {"loaded_at": datetime(2025, 3, day), "line_amount": day} for day in (4, 5, 6)
    ]
    archive.load(lines(*versions), discounts(), "a")
    archive.compact(date(2025, 3, 6))
    assert (get_amounts_as_of(6), get_amounts_as_of(9), len(calls)) == (
        [(5,)],
        [(6,)],
        2,
    )
    DeliveryArchive(spark, str(tmp_path)).load(
        lines({"loaded_at": "2025-03-08", "line_amount": 8}), discounts(), "b"
    )
    assert (get_amounts_as_of(9), len(calls)) == ([(8,)], 4)


def test_row_counts_for_all_as_of_dates_are_computed_in_one_pass(spark, tmp_path):
    first_load = {"loaded_at": "2025-03-04"}
    later_load = {"loaded_at": "2025-03-06"}
    edge_cases = [
        first_load | {"shop": None},
        later_load | {"shop": None},
        later_load | {"shop": 2},
        {"loaded_at": None},
    ]
    archive = DeliveryArchive(spark, str(tmp_path))
    as_of_dates = [date(2025, 3, day) for day in (4, 6, 7)]
    archive.load(
        lines(first_load, first_load, later_load, *edge_cases), discounts(), "all"
    )
    counts_df = archive.row_counts("lines", ["shop"], as_of_dates)
    assert get_executed_plan(counts_df).count("FileScan") == 2
    assert values(counts_df, "as_of", "shop", "shown_rows", "stored_rows") == [
        *[(as_of_dates[1], *group) for group in ((1, 2, 4), (None, 1, 2))],
        *[(as_of_dates[2], *group) for group in ((1, 1, 4), (2, 1, 1), (None, 2, 2))],
    ]


def test_compaction_preserves_snapshots_from_retention_horizon_and_purges_older_versions(
    spark, tmp_path
):
    def make_line(day, amount, **overrides):
        return {"loaded_at": datetime(2025, 3, day), "line_amount": amount, **overrides}

    def get_amounts_as_of(day):
        return [
            amount
            for (amount,) in values(archive.as_of(date(2025, 3, day))[0], "line_amount")
        ]

    archive = DeliveryArchive(spark, str(tmp_path))
    first_batch_df = lines(
        make_line(4, 1), make_line(4, 2, till=None), make_line(4, 3, oper_day=TUESDAY)
    )
    second_batch_df = lines(
        make_line(5, 4), make_line(5, 4), make_line(5, 5, till=None), make_line(6, 6)
    )
    archive.load(first_batch_df, discounts({}), "first")
    initial_files = list_parquet_files(tmp_path)
    with stopping(CommitLog, "add", 1):
        archive.load(second_batch_df, discounts(), "second")
    assert get_amounts_as_of(9) == [1, 2, 3]
    for _ in range(2):
        archive.load(second_batch_df, discounts(), "second")
    assert initial_files <= list_parquet_files(tmp_path) and get_amounts_as_of(5) == [
        1,
        2,
        3,
    ]

    archive.compact(date(2025, 3, 6))
    assert (get_amounts_as_of(6), get_amounts_as_of(7)) == (
        [2, 3, 4, 4, 5],
        [2, 3, 5, 6],
    )
    (monday_file,) = list_parquet_files(tmp_path / "lines") - initial_files
    assert sorted(pq.ParquetFile(monday_file).read()["line_amount"].to_pylist()) == [
        2,
        4,
        4,
        5,
        6,
    ]
    assert len(list_parquet_files(tmp_path)) == 3
    archive.compact(date(2025, 3, 1))
    with pytest.raises(RetentionHorizonError):
        archive.as_of(datetime(2025, 3, 5, 23, 59))


@pytest.fixture
def cards(spark, tmp_path):
    def make_card_rows(*card_uses):
        return [
            {"card_number": card, "loaded_at": loaded_at}
            for card, loaded_at in card_uses
        ]

    stores = CardStores(spark, str(tmp_path))
    old_xml = TRUNCATED_XML_TEMPLATE.format("gone", 'gone"2')
    tables = {
        "line_discounts": discounts(
            *make_card_rows(
                ("gone", OLD), ("gone", OLD), ("", OLD), ("kept", OLD), ("GONE", RECENT)
            )
        ),
        "receipt_cards": table(
            schemas.RECEIPT_CARDS, make_card_rows(("gone", OLD), (None, RECENT))
        ),
        "discount_feed": table(
            schemas.FEED_FILES,
            [(1, "a", OLD, old_xml), (2, "b", RECENT, " card-number='kept'")],
        ),
    }
    stores.add(tables)
    return stores


def dump_folder_contents(directory):
    tables = [
        str(pq.ParquetFile(path).read().to_pylist())
        for path in list_parquet_files(directory)
    ]
    return " ".join(
        [*tables, *[path.read_text() for path in directory.rglob("*.json")]]
    )


def test_dormant_cards_are_fully_erased_after_interruption_and_retry(cards, tmp_path):
    recent_files = {
        path for path in list_parquet_files(tmp_path) if str(CUT_OFF) in str(path)
    }
    with stopping(CommitLog, "add", 2):
        cards.erase_dormant(CUT_OFF)
    cards.erase_dormant(CUT_OFF)

    assert "gone" not in dump_folder_contents(
        tmp_path
    ) and recent_files <= list_parquet_files(tmp_path)
    assert values(cards.read("line_discounts"), "card_number") == [
        ("",),
        ("GONE",),
        ("kept",),
        (None,),
        (None,),
    ]
    assert values(cards.read("receipt_cards"), "card_number") == [(None,)]
    assert cards.read("discount_feed").filter(
        "file_id = 1"
    ).first().xml_text == TRUNCATED_XML_TEMPLATE.format("", "")
    files_after_erasure = list_parquet_files(tmp_path)
    cards.erase_dormant(CUT_OFF)
    assert list_parquet_files(tmp_path) == files_after_erasure
    totals_df = cards.record().groupBy("store").sum("erased")
    assert values(totals_df) == [
        ("discount_feed", 2),
        ("line_discounts", 2),
        ("receipt_cards", 1),
    ]


def test_listed_cards_are_erased_regardless_of_recency(cards, tmp_path):
    cards.erase(table("card_number string", [("kept",), ("kept",), (None,), ("",)]))
    assert "kept" not in dump_folder_contents(tmp_path)
    assert values(cards.mentions().select("card_number").distinct()) == [
        ("GONE",),
        ("gone",),
        ('gone"2',),
    ]
    assert [
        cards.read(name).count()
        for name in ("line_discounts", "receipt_cards", "discount_feed")
    ] == [5, 2, 2]
