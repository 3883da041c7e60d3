"""Tests for streaming jobs on synthetic batches. Each job is restarted after every batch and loses one commit."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    dictionary,
    discounts,
    list_parquet_files,
    lines,
    settings,
    stopping,
    table,
    values,
)
from tillfold.sinks.commits import CommitLog
from tillfold.sinks.stored import StoredTable
from tillfold.sources import schemas
from tillfold.streaming.card_bursts import read_card_bursts, start_card_bursts
from tillfold.streaming.current_receipts import (
    read_current_receipts,
    start_current_receipts,
)
from tillfold.streaming.deliveries import send_heartbeat, stream_deliveries
from tillfold.streaming.discount_match import (
    read_matched_lines,
    read_pending_rows,
    start_discount_match,
)
from tillfold.streaming.feed_ingest import read_ingested_lines, start_feed_ingest
from tillfold.streaming.hourly_sales import read_hourly_sales, start_hourly_sales
from tillfold.streaming.merging import MergeOnReadTable
from tillfold.streaming.promo_days import (
    read_promo_day_discounts,
    start_promo_day_discounts,
)
from tillfold.streaming.spend_alerts import read_spend_alerts, start_spend_alerts


class StreamingJobHarness:
    """Runs a streaming job over a series of batches, each holding one DataFrame per input stream."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.folder = str(root / "job")
        self.state_rows = None

    def run(self, start_query, *batches):
        batches = [batch if isinstance(batch, tuple) else (batch,) for batch in batches]
        source_schemas = {
            str(self.root / f"inbox-{i}"): df.schema.toDDL()
            for i, df in enumerate(batches[0])
        }
        for batch in batches:
            for source_dir, df in zip(source_schemas, batch):
                df.write.parquet(source_dir, mode="append")
            self._run_once(start_query, source_schemas)
        self._forget_last_commit()
        self._run_once(start_query, source_schemas)
        for source_dir in source_schemas:
            send_heartbeat(self.spark, source_dir, datetime(2026, 1, 1))
        self._run_once(start_query, source_schemas, idle_batches=True)

    def _run_once(self, start_query, source_schemas, idle_batches=False):
        with settings({"spark.sql.streaming.noDataMicroBatches.enabled": idle_batches}):
            query = start_query(
                *[
                    stream_deliveries(self.spark, *source)
                    for source in source_schemas.items()
                ],
                folder=self.folder,
            )
            query.awaitTermination()
        self.state_rows = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    def _forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.root / "job" / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def job(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def make_timestamp(day, time="03:00"):
    return datetime.fromisoformat(f"2025-03-{day:02} {time}")


def test_feed_ingest_deduplicates_files_by_name_and_content(spark, job):
    def make_feed_files(*entries):
        # The second purchase in each file is deliberately truncated.
        xml_template = '<purchase><positions><position amount="{}"/></positions></purchase><purchase a'
        return table(
            schemas.FEED_FILES,
            [
                (file_no, name, make_timestamp(file_no), xml_template.format(amount))
                for file_no, name, amount in entries
            ],
        )

    job.run(
        start_feed_ingest,
        make_feed_files((1, "a", 1), (2, "a", 1)),
        make_feed_files((28, "a", 1), (29, "a", 2), (30, "b", 1)),
    )
    assert values(read_ingested_lines(spark, job.folder), "line_amount") == [
        (1,),
        (1,),
        (2,),
    ]
    assert spark.read.parquet(f"{job.folder}/damaged_purchases/rows").count() == 3


@pytest.mark.parametrize("salts", [1, 3])
def test_lines_and_discounts_are_joined_within_72_hours(spark, job, salts):
    def make_discount(line_no, loaded_at):
        return {"line_no": line_no, "promo_code": "A", "loaded_at": loaded_at}

    job.run(
        partial(start_discount_match, salts=salts),
        (
            lines(),
            discounts(
                make_discount(1, make_timestamp(7, "02:59:59")),
                make_discount(2, make_timestamp(7)),
            ),
        ),
        (
            lines(
                *[
                    {"line_no": line_no, "loaded_at": make_timestamp(10)}
                    for line_no in (1, 2, 3, None)
                ]
            ),
            discounts(make_discount(9, make_timestamp(10))),
        ),
        (
            lines({"line_no": 5, "loaded_at": make_timestamp(13)}),
            discounts(make_discount(9, make_timestamp(13))),
        ),
        (
            lines(),
            discounts(
                make_discount(None, make_timestamp(13)),
                make_discount(None, make_timestamp(13)),
                make_discount(3, make_timestamp(13, "03:00:01")),
            ),
        ),
    )
    matched_rows = values(
        read_matched_lines(spark, job.folder), "line_no", "promo_code"
    )
    assert matched_rows == [
        (1, None),
        (2, "A"),
        (3, None),
        (5, None),
        (None, "A"),
        (None, "A"),
    ]
    assert job.state_rows == 0
    assert read_pending_rows(spark, job.folder).isEmpty()


def test_discount_match_buffers_only_unexpired_rows_without_state_store(spark, job):
    lines_df = lines(
        {"line_no": 1, "loaded_at": make_timestamp(4)},
        *[{"line_no": 2, "loaded_at": make_timestamp(20)}] * 300,
    )
    discounts_df = discounts(
        *[
            {"line_no": line_no, "promo_code": "A", "loaded_at": make_timestamp(day)}
            for line_no, day in ((1, 4), (2, 20))
        ]
    )
    source_schemas = {
        str(job.root / f"inbox-{i}"): df.schema.toDDL()
        for i, df in enumerate((lines_df, discounts_df))
    }
    for source_dir, df in zip(source_schemas, (lines_df, discounts_df)):
        df.write.parquet(source_dir)
    job._run_once(start_discount_match, source_schemas)
    assert job.state_rows == 0
    pending_counts_df = (
        read_pending_rows(spark, job.folder).groupBy("side", "line_no").count()
    )
    assert values(pending_counts_df) == [("discounts", 2, 1), ("lines", 2, 300)]

    job.run(
        start_discount_match,
        (
            lines(),
            discounts(
                {"line_no": 2, "promo_code": "B", "loaded_at": make_timestamp(22)}
            ),
        ),
    )
    matched_counts_df = (
        read_matched_lines(spark, job.folder).groupBy("line_no", "promo_code").count()
    )
    assert values(matched_counts_df) == [(1, "A", 1), (2, "A", 300), (2, "B", 300)]


@pytest.mark.parametrize("merge_every", [1, 9])
def test_late_discounts_update_daily_totals_without_double_counting_receipts(
    spark, job, merge_every
):
    base_row = {"promo_code": "A", "discount_amount": 1, "promo_qty": 1, "till": None}
    late_row = {**base_row, "loaded_at": "2025-12-01 00:00"}
    dictionary_df = dictionary(
        (100, "A", "Fair", None, None), (100, "R", "Rounding", None, None)
    )
    job.run(
        partial(
            start_promo_day_discounts, dictionary=dictionary_df, merge_every=merge_every
        ),
        discounts(
            base_row,
            {**base_row, "shop": 2},
            {**base_row, "shop": None},
            {**base_row, "promo_code": "R"},
        ),
        discounts(late_row, {**late_row, "receipt_no": 2, "discount_amount": None}),
    )
    assert values(read_promo_day_discounts(spark, job.folder)) == [
        (date(2025, 3, 3), 1, "Fair", 2, 3, 2),
        (date(2025, 3, 3), 2, "Fair", 1, 1, 1),
    ]


def test_hourly_sales_aggregates_on_time_lines_and_evicts_state(spark, job):
    def make_line(committed_at, loaded_at, amount):
        return {
            "shop": None,
            "date_commit": committed_at,
            "loaded_at": loaded_at,
            "line_amount": amount,
        }

    job.run(
        partial(start_hourly_sales, merge_every=2),
        lines(
            make_line(make_timestamp(9, "02:00"), make_timestamp(9), 1),
            make_line(make_timestamp(9), make_timestamp(9), 2),
            make_line(None, make_timestamp(9), 4),
            make_line(make_timestamp(10), make_timestamp(9), 8),
        ),
        lines(make_line(make_timestamp(12, "02:59"), make_timestamp(12, "02:59"), 16)),
        lines(
            make_line(make_timestamp(9, "02:59"), make_timestamp(12, "02:59"), 32),
            make_line(make_timestamp(9, "02:58"), make_timestamp(12, "02:59"), 64),
        ),
    )
    assert values(
        read_hourly_sales(spark, job.folder), "window_start", "line_rows", "sales"
    ) == [
        (make_timestamp(9, "02:00"), 2, 33),
        (make_timestamp(9, "03:00"), 1, 2),
        (make_timestamp(12, "02:00"), 1, 16),
    ]
    assert values(
        spark.read.parquet(f"{job.folder}/set_aside/rows"), "line_amount"
    ) == [(4,), (8,), (64,)]
    assert job.state_rows == 0


@pytest.mark.parametrize("merge_every", [1, 9])
def test_current_receipts_keeps_latest_version_regardless_of_arrival_order(
    spark, job, merge_every
):
    def make_line(line_no, day, amount, receipt_no=1):
        return {
            "receipt_no": receipt_no,
            "line_no": line_no,
            "loaded_at": make_timestamp(day),
            "line_amount": amount,
        }

    job.run(
        partial(start_current_receipts, merge_every=merge_every),
        lines(make_line(1, 5, 1), make_line(2, 5, 2), make_line(1, 5, 3, receipt_no=2)),
        lines(make_line(1, 6, None), make_line(1, 6, 4), make_line(None, 9, 5)),
        lines(make_line(3, 4, 6), make_line(4, 6, 7)),
    )
    current_rows = values(
        read_current_receipts(spark, job.folder), "receipt_no", "line_no", "line_amount"
    )
    assert current_rows == [(1, 1, 4), (1, 4, 7), (2, 1, 3)]
    assert values(spark.read.parquet(f"{job.folder}/rejected/rows"), "line_amount") == [
        (5,)
    ]


def test_merge_on_read_table_writes_only_deltas_until_merge_is_due(spark, tmp_path):
    def merge_max_per_day(base_df, changes_df):
        return (
            base_df.union(changes_df.drop("batch_id"))
            .groupBy("day")
            .agg(F.max("value").alias("value"))
        )

    def add_batch(batch_id, day, value):
        merge_on_read_table.add(
            table("day date, value int", [(date(2025, 3, day), value)]),
            batch_id,
            merge_every=2,
        )

    base_table = StoredTable(spark, str(tmp_path), "day date, value int", "day")
    merge_on_read_table = MergeOnReadTable(
        base_table, "day date, value int", merge_max_per_day
    )
    add_batch(0, 1, 5)
    assert not list_parquet_files(tmp_path / "rows") and values(
        merge_on_read_table.read(), "value"
    ) == [(5,)]
    with stopping(CommitLog, "add"):
        add_batch(1, 2, 6)
    for _ in range(2):
        add_batch(1, 2, 6)
    merged_files = list_parquet_files(tmp_path / "rows")
    add_batch(2, 1, 7)
    assert values(base_table.read(), "value") == [(5,), (6,)] and values(
        merge_on_read_table.read(), "value"
    ) == [(6,), (7,)]
    assert (
        list_parquet_files(tmp_path / "rows") == merged_files
        and len(list((tmp_path / "changes").iterdir())) == 2
    )


def test_late_row_merges_sessions_and_full_gap_splits_them(spark, job):
    def make_discount(time, receipt_no, loaded_day=4, card="C"):
        sale_time = make_timestamp(4, time) if time < "01" else make_timestamp(3, time)
        timestamps = {"sale_time": sale_time, "loaded_at": make_timestamp(loaded_day)}
        return {
            "card_number": card,
            "receipt_no": receipt_no,
            "discount_amount": 1,
            **timestamps,
        }

    job.run(
        start_card_bursts,
        discounts(
            make_discount("23:20", 1),
            make_discount("23:20", 1),
            make_discount("00:10", None),
            make_discount("00:40", 4),
        ),
        discounts(
            make_discount("23:45", 2, loaded_day=6),
            *[make_discount("23:21", 1, loaded_day=6, card="D")] * 2,
        ),
        discounts(make_discount("00:25", 5, loaded_day=8)),
    )
    assert values(read_card_bursts(spark, job.folder)) == [
        ("C", 1, make_timestamp(3, "23:20"), make_timestamp(4, "00:10"), 3, 4)
    ]
    assert job.state_rows == 0


def test_spend_alerts_fire_once_per_threshold_and_aggregate_by_load_time(spark, job):
    def make_discount(day, amount, promo_code="A"):
        return {
            "promo_code": promo_code,
            "loaded_at": make_timestamp(day),
            "discount_amount": amount,
        }

    job.run(
        start_spend_alerts,
        discounts(
            make_discount(1, 1500),
            make_discount(1, 5000, "ROUND"),
            make_discount(1, 5000, None),
        ),
        discounts(
            make_discount(1, -600), make_discount(2, 100), make_discount(3, -500)
        ),
        discounts(make_discount(4, None), make_discount(5, 600)),
        discounts(make_discount(6, 200_000)),
    )
    assert values(read_spend_alerts(spark, job.folder)) == [
        ("A", 1000, make_timestamp(2), 1000),
        ("A", 10_000, make_timestamp(6), 201_100),
        ("A", 100_000, make_timestamp(6), 201_100),
    ]


def make_out_of_order_batches(make_df, time_column, **common_fields):
    """Return three single-row batches with load dates of March 20, 21 and 2, so the last one arrives late."""
    return [
        make_df(
            {
                **common_fields,
                time_column: make_timestamp(day),
                "loaded_at": make_timestamp(day),
                "receipt_no": day,
            }
        )
        for day in (20, 21, 2)
    ]


@pytest.mark.parametrize("tolerance_hours", [1, 1000])
def test_late_line_is_aggregated_or_quarantined_depending_on_tolerance(
    spark, job, tolerance_hours
):
    job.run(
        partial(start_hourly_sales, tolerance_hours=tolerance_hours),
        *make_out_of_order_batches(lines, "date_commit"),
    )
    window_starts = values(read_hourly_sales(spark, job.folder), "window_start")
    if tolerance_hours == 1:
        assert window_starts == [(make_timestamp(20),), (make_timestamp(21),)]
        assert values(
            spark.read.parquet(f"{job.folder}/set_aside/rows"), "receipt_no"
        ) == [(2,)]
    else:
        assert len(window_starts) == 3 and not Path(job.folder, "set_aside").exists()


@pytest.mark.parametrize("start", [start_card_bursts, start_spend_alerts])
def test_late_discount_is_quarantined(spark, job, start):
    job.run(
        start,
        *make_out_of_order_batches(
            discounts, "sale_time", card_number="C", promo_code="A"
        ),
    )
    assert values(spark.read.parquet(f"{job.folder}/too_late/rows"), "receipt_no") == [
        (2,)
    ]


def test_discount_match_quarantines_late_rows_from_both_streams_and_spreads_skewed_key_across_tasks(
    spark, job
):
    batches = list(
        zip(
            make_out_of_order_batches(lines, "date_commit"),
            make_out_of_order_batches(discounts, "date_commit", promo_code="A"),
        )
    )
    job.run(
        start_discount_match,
        *batches,
        (lines(*[{"loaded_at": make_timestamp(22)}] * 900), discounts()),
    )
    matched_df = read_matched_lines(spark, job.folder)
    assert values(matched_df.groupBy("receipt_no", "promo_code").count()) == [
        (1, None, 900),
        (20, "A", 1),
        (21, "A", 1),
    ]
    for late_table in ("late_lines", "late_discounts"):
        assert values(
            spark.read.parquet(f"{job.folder}/{late_table}/rows"), "receipt_no"
        ) == [(2,)]
    task_counts_df = (
        matched_df.filter("receipt_no = 1").groupBy(F.input_file_name()).count()
    )
    assert max(count for _, count in task_counts_df.collect()) < 750
