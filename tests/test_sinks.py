"""Tests for sinks: overwrite scope, file layout and recovery from interrupted writes."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import list_parquet_files, get_executed_plan, settings, table, values
from tillfold.sinks import outputs
from tillfold.sinks.days import DayPartitionedTable
from tillfold.sinks.files import Location
from tillfold.sinks.scratch import (
    CHECKPOINT_SETTING,
    WorkingTable,
    materialize,
    create_scratch_folder,
)
from tillfold.sinks.stored import SHOP_BUCKETS_SETTING, StoredTable

SHOPS_SCHEMA = "shop bigint, sales int"
DAYS_SCHEMA = "day date, key int, value int"
SHOP_DAYS_SCHEMA = "day date, shop bigint, value int"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_write_by_shop_overwrites_all_shops_and_read_shop_scans_one_partition(
    spark, tmp_path
):
    outputs.write_by_shop(table(SHOPS_SCHEMA, [(1, 10), (2, 20)]), str(tmp_path))
    assert values(
        outputs.write_by_shop(table(SHOPS_SCHEMA, [(1, 11), (3, 30)]), str(tmp_path))
    ) == [(1, 11), (3, 30)]
    shop_df = outputs.read_shop(spark, str(tmp_path), 3)
    assert values(shop_df, "shop", "sales") == [(3, 30)]
    assert all("shop=3" in path for path in shop_df.inputFiles())


def test_publish_shops_preserves_other_shop_partitions(tmp_path):
    outputs.publish_shops(table(SHOPS_SCHEMA, [(1, 10), (2, 20)]), str(tmp_path))
    shop_2_files = list_parquet_files(tmp_path / "by_shop" / "shop=2")
    for _ in range(2):
        assert values(
            outputs.publish_shops(table(SHOPS_SCHEMA, [(1, 11)]), str(tmp_path))
        ) == [(1, 11), (2, 20)]
    assert list_parquet_files(tmp_path / "by_shop" / "shop=2") == shop_2_files


@pytest.mark.parametrize("write", [outputs.publish_shops, outputs.write_by_shop])
def test_rows_clustered_by_shop_are_written_without_repartitioning(
    spark, tmp_path, write
):
    df = spark.range(0, 10, numPartitions=5).selectExpr(
        "id DIV 2 AS shop", "id AS sales"
    )
    assert values(write(df, str(tmp_path), clustered=True)) == values(df)
    partition_tasks = sorted(
        (path.parent.name, int(path.name.split("-")[1]))
        for path in list_parquet_files(tmp_path)
    )
    assert partition_tasks == [(f"shop={task}", task) for task in range(5)]


@pytest.fixture
def stored(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), DAYS_SCHEMA, day_col="day")
    stored_table.seed(
        table(
            DAYS_SCHEMA,
            [(MONDAY, 1, 10), (MONDAY, 2, 20), (TUESDAY, 1, 30), (None, None, 40)],
        )
    )
    return stored_table


def replace(stored_table, *rows):
    changes_df = table(DAYS_SCHEMA, rows)
    stored_table.replace_groups(
        changes_df.select("day", "key"), changes_df.filter(F.col("value").isNotNull())
    )


def test_replace_groups_preserves_other_day_partitions(stored, tmp_path):
    tuesday_files = list_parquet_files(tmp_path / "rows" / f"day={TUESDAY}")
    replace(stored, (MONDAY, 1, 11), (None, None, 41))
    assert values(stored.read()) == [
        (MONDAY, 1, 11),
        (MONDAY, 2, 20),
        (TUESDAY, 1, 30),
        (None, None, 41),
    ]
    assert list_parquet_files(tmp_path / "rows" / f"day={TUESDAY}") == tuesday_files
    assert not list_parquet_files(tmp_path / "staged")


def test_replacing_few_groups_scans_table_once(stored, monkeypatch):
    plans = []

    def save_spy(rows, *args):
        plans.append(get_executed_plan(rows))
        outputs.save(rows, *args)

    monkeypatch.setattr("tillfold.sinks.stored.save", save_spy)
    monkeypatch.setattr("tillfold.sinks.stored._MAX_BROADCAST_GROUPS", 1, raising=False)
    replace(
        stored, (MONDAY, 1, 11), (date(2025, 3, 5), 1, 50), (date(2025, 3, 5), 2, 60)
    )
    assert [plan.count("FileScan") for plan in plans] == [1]
    assert values(stored.read(), "value") == [(11,), (20,), (30,), (40,), (50,), (60,)]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_replace_groups_handles_null_and_duplicate_keys_with_or_without_broadcast(
    stored, monkeypatch, most_broadcast
):
    monkeypatch.setattr("tillfold.sinks.stored._MAX_BROADCAST_GROUPS", most_broadcast)
    replace(stored)
    replace(
        stored,
        (MONDAY, 1, 11),
        (MONDAY, 1, 11),
        (MONDAY, None, 12),
        (None, None, 41),
        (TUESDAY, 1, None),
    )
    assert values(stored.read()) == [(MONDAY, 1, 11)] * 2 + [
        (MONDAY, 2, 20),
        (MONDAY, None, 12),
        (None, None, 41),
    ]


def test_replace_groups_can_empty_a_day_partition(stored):
    replace(stored, (TUESDAY, 1, None))
    assert values(stored.read(), "value") == [(10,), (20,), (40,)]


def test_seed_is_noop_on_existing_table(stored):
    stored.seed(table(DAYS_SCHEMA, []))
    assert stored.read().count() == 4


def test_interrupted_overwrite_is_recovered_by_next_write(
    stored, tmp_path, monkeypatch
):
    def fail_mid_publish(*_):
        shutil.rmtree(tmp_path / "rows" / f"day={MONDAY}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish", fail_mid_publish)
        replace(stored, (MONDAY, 1, 11))
    replace(stored, (MONDAY, 3, 50))
    replace(stored, (TUESDAY, 1, 31))
    assert values(stored.read(), "value") == [(11,), (20,), (31,), (40,), (50,)]


@pytest.fixture
def bucketed(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), SHOP_DAYS_SCHEMA, "day", shop_buckets=3
    )
    stored_table.seed(
        table(SHOP_DAYS_SCHEMA, [(MONDAY, shop, 0) for shop in (1, 2, 3, 4, None)])
    )
    return stored_table


def overwrite_shop_values(stored_table, value, *shops):
    changes_df = table(SHOP_DAYS_SCHEMA, [(MONDAY, shop, value) for shop in shops])
    stored_table.replace_groups(changes_df.select("day", "shop"), changes_df)


def test_correction_rewrites_only_affected_bucket_in_one_write(
    bucketed, tmp_path, monkeypatch
):
    files_before = list_parquet_files(tmp_path / "rows")
    writes = []
    monkeypatch.setattr(
        "tillfold.sinks.stored.save", lambda *args: writes.append(outputs.save(*args))
    )
    overwrite_shop_values(bucketed, 9, 4)
    assert values(bucketed.read(), "shop", "value") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 9),
        (None, 0),
    ]
    assert {
        path.parent.name
        for path in files_before ^ list_parquet_files(tmp_path / "rows")
    } == {"shop_bucket=1"}
    assert len(writes) == 1 and len(list_parquet_files(tmp_path / "superseded")) == 1


def test_correction_writes_unchanged_and_changed_rows_to_separate_files(
    spark, bucketed, tmp_path
):
    overwrite_shop_values(bucketed, 9, 4)
    files = list_parquet_files(tmp_path / "rows" / f"day={MONDAY}" / "shop_bucket=1")
    assert sorted(values(spark.read.parquet(str(path))) for path in files) == [
        [(1, 0)],
        [(4, 9)],
    ]


def test_partition_is_compacted_at_file_limit(bucketed, tmp_path, monkeypatch):
    monkeypatch.setattr("tillfold.sinks.stored._MAX_FILES_PER_PART", 2)
    for shop, expected_file_count in ((4, 2), (7, 1)):
        overwrite_shop_values(bucketed, 9, shop)
        assert (
            len(
                list_parquet_files(
                    tmp_path / "rows" / f"day={MONDAY}" / "shop_bucket=1"
                )
            )
            == expected_file_count
        )
    assert values(bucketed.read(), "shop", "value") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 9),
        (7, 9),
        (None, 0),
    ]


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    with settings({SHOP_BUCKETS_SETTING: "50"}):
        StoredTable(spark, str(tmp_path), SHOP_DAYS_SCHEMA, "day", shop_buckets=3).seed(
            table(SHOP_DAYS_SCHEMA, [(MONDAY, 49, 0)])
        )
    reopened = StoredTable(
        spark, str(tmp_path), SHOP_DAYS_SCHEMA, "day", shop_buckets=3
    )
    overwrite_shop_values(reopened, 9, 49)
    assert values(reopened.read(), "value") == [(9,)]
    assert {path.parent.name for path in list_parquet_files(tmp_path / "rows")} == {
        "shop_bucket=49"
    }


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_write_recovers_from_interruption_between_any_two_moves(
    bucketed, monkeypatch, moves
):
    allowed_moves = iter(range(moves))
    original_move = Location.move_to

    def move_or_fail(source, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        overwrite_shop_values(bucketed, 8, 1, 2)
    overwrite_shop_values(bucketed, 9, None)
    assert values(bucketed.read(), "shop", "value") == [
        (1, 8),
        (2, 8),
        (3, 0),
        (4, 0),
        (None, 9),
    ]


def test_working_table_keeps_only_latest_version(spark):
    def exists(rows):
        return Location(spark, rows.inputFiles()[0]).exists()

    with WorkingTable("test") as working_table:
        first_df = working_table.replace(spark.range(3))
        second_df = working_table.replace(first_df.filter("id > 0"))
        assert second_df.count() == 2 and not exists(first_df)
    assert not exists(second_df)


def test_save_csv_limits_rows_per_file(spark, tmp_path):
    outputs.save_csv(
        spark.range(0, 7, numPartitions=1).select(F.array("id").alias("a.b")),
        str(tmp_path),
        max_rows=4,
    )
    lines_by_file = [
        path.read_text().split() for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert list(map(len, lines_by_file)) == [4, 4, 2] and lines_by_file[-1] == [
        '"a.b"',
        '"[6]"',
    ]


def test_failed_validation_leaves_table_unchanged(stored):
    def fail_validation(_):
        raise ValueError

    with pytest.raises(ValueError):
        stored.rewrite(
            lambda rows: rows.withColumn("value", F.lit(0)),
            [MONDAY],
            check=fail_validation,
        )
    replace(stored, (TUESDAY, 1, 31))
    assert values(stored.read(), "value") == [(10,), (20,), (31,), (40,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    df = materialize(spark.range(3), "test")
    assert values(df) == [(0,), (1,), (2,)]
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_rewrite_shuffles_once_and_writes_one_file_per_day(
    spark, tmp_path, monkeypatch
):
    day_table = DayPartitionedTable(spark, str(tmp_path), "day")
    shuffle_counts = []
    write_parquet = DataFrameWriter.parquet
    for key in range(3):
        day_table.append(table(DAYS_SCHEMA, [(MONDAY, key, 1), (TUESDAY, key, 2)]))

    def parquet_spy(writer, *args, **kwargs):
        shuffle_counts.append(get_executed_plan(writer._df).count("Exchange"))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    day_table.rewrite([MONDAY, TUESDAY], lambda rows: rows.filter("key > 0"))
    assert shuffle_counts == [1, 0]
    assert (
        day_table.read().count() == 4
        and len(list_parquet_files(tmp_path / "rows")) == 2
    )
