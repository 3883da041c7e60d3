"""Tests that sketch and sample estimates match exact results within their error bounds."""

import math
import statistics
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import fetch_sql_rows, values
from tillfold.domain import RECEIPT_KEY
from tillfold.report.sql import RECEIPT
from tillfold.sketches import distributions, queries, reach, sampling
from tillfold.sources.tables import Tables


def test_approx_reach_is_close_to_exact_counts(spark, data_dir):
    exact = fetch_sql_rows(
        """SELECT promo_code, date_trunc('week', sale_time)::DATE AS week, count(*),
                  count(DISTINCT (sale_time::DATE, shop, till, shift, receipt_no)), count(DISTINCT card_number)
           FROM line_discounts WHERE promo_code IS NOT NULL AND sale_time IS NOT NULL
           GROUP BY promo_code, ROLLUP (week) ORDER BY ALL""",
        data_dir,
    )
    estimated = values(queries.approx_promo_reach(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.03) for row in exact
    ]


def test_approx_audience_overlap_matches_exact_counts(spark, data_dir):
    audiences = fetch_sql_rows(
        """SELECT promo_code, list(DISTINCT card_number) FROM line_discounts
           WHERE card_number IS NOT NULL AND promo_code <> 'ROUND'
           GROUP BY promo_code ORDER BY count(*) DESC, promo_code LIMIT 20""",
        data_dir,
    )
    pairs = combinations(sorted(audiences), 2)
    exact = [
        (a, b, len({*cards_a} | {*cards_b}), len({*cards_a} & {*cards_b}))
        for (a, cards_a), (b, cards_b) in pairs
    ]
    assert (
        values(queries.approx_promo_audience_overlap(spark, data_dir).drop("overlap"))
        == exact
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    discounts_df = spark.range(300_000).selectExpr(
        "if(id < 150000, 'A', 'B') AS promo_code",
        "string(id % 200000) AS card_number",
        "TIMESTAMP_NTZ '2025-03-03 12:00:00' + make_dt_interval(id % 7) AS sale_time",
        *["1L AS shop", "1L AS till", "1L AS shift", "id AS receipt_no"],
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS goods_code",
    )
    total_reach_df = reach.promo_reach(reach.daily_reach_sketches(discounts_df)).filter(
        "week_start IS NULL"
    )
    assert (
        values(total_reach_df, "receipts", "cards")
        == [pytest.approx((150_000, 150_000), rel=0.03)] * 2
    )
    overlap = values(
        reach.audience_overlap(discounts_df), "either_cards", "shared_cards"
    )
    assert overlap == [pytest.approx((200_000, 100_000), abs=6000)]
    heavy_hitters = values(
        distributions.frequent_promo_goods(discounts_df),
        "goods_code",
        "estimated_rows",
        "total_rows",
    )
    assert heavy_hitters == [(-1, pytest.approx(300, abs=150), 300_000)] * 2


def test_heavy_hitters_include_all_frequent_pairs_and_exclude_rare_ones(
    spark, data_dir
):
    counts = fetch_sql_rows(
        "SELECT promo_code, goods_code, count(*) FROM line_discounts GROUP BY ALL",
        data_dir,
    )
    exact = {
        (code, goods): count
        for code, goods, count in counts
        if None not in (code, goods)
    }
    total = sum(exact.values())
    heavy_hitters = {
        tuple(row[:2]): row
        for row in queries.approx_heavy_promo_goods(spark, data_dir).collect()
    }
    assert heavy_hitters.keys() >= {
        pair for pair, count in exact.items() if count >= total / 1000
    }
    for pair, row in heavy_hitters.items():
        assert exact[pair] >= total / 2000
        assert (row.estimated_rows, row.total_rows) == (
            pytest.approx(exact[pair], abs=total / 2000),
            total,
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = fetch_sql_rows(
        f"""SELECT shop, discounted, list(amount ORDER BY amount)
            FROM (SELECT shop, max(receipt_amount) AS amount, coalesce(max(receipt_discount), 0) > 0 AS discounted
                  FROM receipt_lines GROUP BY {RECEIPT})
            WHERE shop IS NOT NULL AND amount > 0 GROUP BY ALL ORDER BY shop, discounted""",
        data_dir,
    )
    estimated = values(queries.approx_receipt_quantiles(spark, data_dir))
    for (*group_key, amounts), row in zip(groups, estimated, strict=True):
        assert row[:3] == (*group_key, len(amounts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )


def test_stratified_sample_selects_whole_receipts_proportionally(
    spark, data_dir, tmp_path
):
    statement = f"SELECT {RECEIPT}, count(*), coalesce(sum(line_amount), 0) FROM receipt_lines GROUP BY ALL"
    receipts_by_shop = defaultdict(set)
    for receipt in fetch_sql_rows(statement, data_dir):
        receipts_by_shop[receipt[1]].add(receipt)
    sample = queries.stratified_receipt_sample(spark, data_dir, str(tmp_path)).collect()
    assert spark.read.parquet(f"{tmp_path}/sampled_lines").count() == sum(
        row.line_rows for row in sample
    )

    error = variance = 0
    for shop, receipts in receipts_by_shop.items():
        shop_sample = [row for row in sample if row.shop == shop]
        n = len(receipts)
        k = math.ceil(len(receipts) / 20)
        assert (
            len({row[:-1] for row in shop_sample} & receipts) == len(shop_sample) == k
        )
        assert {row.weight for row in shop_sample} == {n / k}
        sales = [float(receipt[-1]) for receipt in receipts]
        error += sum(row.weight * float(row.sales) for row in shop_sample) - sum(sales)
        variance += n * (n - k) / k * statistics.variance(sales) if n > 1 else 0
    assert abs(error) <= 5 * math.sqrt(variance)


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, awkward_dir):
    lines_df = Tables(spark, awkward_dir).lines
    sampled_keys = values(sampling.sample_receipts(lines_df), *RECEIPT_KEY)
    assert (
        values(
            sampling.sample_receipts(lines_df.union(lines_df).repartition(5)),
            *RECEIPT_KEY,
        )
        == sampled_keys
    )
    assert (
        values(sampling.sample_receipts(lines_df, seed=1), *RECEIPT_KEY) != sampled_keys
    )
