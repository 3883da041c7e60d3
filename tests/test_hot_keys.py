"""Data skew tests: partitions stay balanced with a hot key on a third of the rows and AQE and auto-broadcast off."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    dictionary,
    discounts,
    lines,
    get_executed_plan,
    settings,
    table,
    values,
)
from tillfold.analytics.baskets import goods_basket_rank
from tillfold.models import offers
from tillfold.operators import itemsets, joins
from tillfold.operators.joins import join_null_safe, join_salted
from tillfold.streaming.card_bursts import join_uses_to_sessions
from tillfold.streaming.promo_days import aggregate_named_discounts

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def plain_shuffles():
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings({**unoptimized_conf, "spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")


@pytest.fixture
def salted_joins(monkeypatch):
    """Capture the result of each `join_salted` call in the itemsets and offers modules."""
    results = []

    def spy_join_salted(*args):
        results.append(join_salted(*args))
        return results[-1]

    for module in (itemsets, offers):
        monkeypatch.setattr(module, "join_salted", spy_join_salted)
    return results


def get_max_partition_share(df):
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_matches_unsalted_join_without_skew(rows, how):
    rows = rows.withColumn("key", F.nullif("key", F.lit(0)))
    lookup = table(
        "key long, name string",
        [(1, "a"), (1, "b"), (None if how == "left" else -1, "c")],
    )
    unsalted_df = join_null_safe(rows, lookup, ["key"], how)
    salted_df = join_salted(rows, lookup, ["key"], ["id"], how)
    assert values(salted_df) == values(unsalted_df)
    assert (
        get_max_partition_share(salted_df)
        < 0.15
        < 0.33
        < get_max_partition_share(unsalted_df)
    )


def test_lookup_is_broadcast_only_below_size_threshold(rows, monkeypatch):
    lookup = table("key long, name string", [(0, "hot"), (1, None)])
    broadcast_df = joins.join_lookup(rows, lookup, ["key"], ["id"], "left")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 64)
    salted_df = joins.join_lookup(rows, lookup, ["key"], ["id"], "left")
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(salted_df)
    assert (
        values(salted_df) == values(broadcast_df)
        and get_max_partition_share(salted_df) < 0.15
    )


def test_hot_card_is_partitioned_by_time(rows):
    start_time = "TIMESTAMP_NTZ '2025-03-03 08:00:00'"
    uses_df = rows.selectExpr(
        "string(key) AS card_number",
        "1L AS shop",
        f"{start_time} + id * INTERVAL 8 SECONDS AS sale_time",
    )
    session_bounds = [
        F.min("sale_time").alias("first_sale"),
        F.max("sale_time").alias("last_sale"),
    ]
    joined_df = join_uses_to_sessions(
        uses_df, uses_df.groupBy("card_number", "shop").agg(*session_bounds)
    )
    assert joined_df.count() == NUM_ROWS and get_max_partition_share(joined_df) < 0.15


def test_hot_dictionary_key_is_partitioned_by_receipt(rows):
    constant_cols = [
        f"1L AS {name}"
        for name in ("shop", "till", "shift", "discount_amount", "promo_qty")
    ]
    discounts_df = rows.selectExpr(
        "DATE '2025-03-03' AS sale_day",
        "id AS receipt_no",
        "key AS goods_code",
        "'A' AS promo_code",
        *constant_cols,
    )
    result_df = aggregate_named_discounts(
        discounts_df,
        dictionary(*[(code, "A", "Fair", None, None) for code in range(1000)]),
    )
    assert result_df.count() == NUM_ROWS and get_max_partition_share(result_df) < 0.15


def test_hot_item_is_salted_by_basket(rows, salted_joins):
    itemsets.Baskets.of(
        rows.selectExpr("id DIV 3 AS basket", "key AS item"), min_support=2
    )
    assert [
        get_max_partition_share(joined_df) < 0.15 for joined_df in salted_joins
    ] == [True]


def test_goods_ranking_does_not_shuffle_lines_by_goods_code(salted_joins):
    items = [(1, 10), (1, 20), (2, 10), (2, 20), (2, 30)]
    ranked_df = goods_basket_rank(
        lines(*[{"receipt_no": no, "goods_code": code} for no, code in items]),
        iterations=1,
    )
    assert values(ranked_df, "goods_code", "neighbours") == [(10, 1), (20, 1), (30, 0)]
    assert not salted_joins


def test_offer_joins_salt_hot_items_by_card(rows, salted_joins):
    discounts_df = rows.selectExpr(
        "string(id DIV 6) AS card_number",
        "key AS goods_code",
        "'A' AS promo_code",
        "TIMESTAMP_NTZ '2025-03-03' AS sale_time",
    )
    offers.recommend_offers(discounts_df, date(2025, 3, 4), k=2)
    assert [get_max_partition_share(joined_df) < 0.2 for joined_df in salted_joins] == [
        True
    ] * 3
