"""Test the models for holdout accuracy, recovery of synthetic effects and absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import (
    assert_same_table,
    dictionary,
    discounts,
    journal,
    lines,
    fetch_sql_rows,
    values,
)
from tillfold.models import queries
from tillfold.models.forecast import forecast_demand
from tillfold.models.incrementality import net_incremental_effect
from tillfold.models.mechanics import infer_mechanics
from tillfold.models.offers import recommend_offers
from tillfold.models.propensity import predict_return_propensity
from tillfold.models.queries import CAMPAIGN_START, FORECAST_START
from tillfold.models.segments import shop_segments
from tillfold.sources.tables import Tables


@pytest.fixture
def awkward(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_forecast_outperforms_naive_baselines(spark, sample_dir, tmp_path):
    forecast = queries.promo_demand_forecast(spark, sample_dir, str(tmp_path)).collect()
    sql = "SELECT goods_code, oper_day, sum(line_qty) FROM receipt_lines WHERE line_qty > 0 GROUP BY ALL"
    units = {
        (goods, day): float(qty)
        for goods, day, qty in fetch_sql_rows(sql, sample_dir)
        if goods and day
    }
    training_goods = {goods for goods, day in units if day < FORECAST_START}
    holdout_keys = [
        (goods, FORECAST_START + timedelta(n))
        for goods in training_goods
        for n in range(7)
    ]
    assert {tuple(row[:2]): float(row.actual_units) for row in forecast} == {
        key: units.get(key, 0) for key in holdout_keys
    }

    training_days = [FORECAST_START - timedelta(n) for n in range(1, 50)]
    predictions = {
        "model": [row.forecast_units for row in forecast],
        "week_before": [
            units.get((row.goods_code, row.oper_day - timedelta(7)), 0)
            for row in forecast
        ],
        "mean": [
            np.mean([units.get((row.goods_code, day), 0) for day in training_days])
            for row in forecast
        ],
    }
    actual = np.array([float(row.actual_units) for row in forecast])
    rmse = {
        method: np.sqrt(np.mean((predicted - actual) ** 2))
        for method, predicted in predictions.items()
    }
    assert rmse["model"] < min(rmse["week_before"], rmse["mean"])
    assert dict(
        values(spark.read.parquet(f"{tmp_path}/forecast_errors"), "method", "rmse")
    ) == approx(rmse)


def test_future_sales_do_not_leak_into_forecast(awkward):
    with_future, without_future = (
        forecast_demand(lines_df, awkward.journal, FORECAST_START)
        .drop("actual_units")
        .toArrow()
        for lines_df in (
            awkward.lines,
            awkward.lines.filter(F.col("oper_day") < FORECAST_START),
        )
    )
    assert_same_table(with_future, without_future)
    assert all(
        0 <= units < float("inf") for units in with_future["forecast_units"].to_pylist()
    )


def test_constant_sales_produce_constant_forecast():
    lines_df = lines(
        *[
            {"oper_day": FORECAST_START - timedelta(n), "line_qty": 3}
            for n in range(1, 15)
        ]
    )
    assert [
        row.forecast_units
        for row in forecast_demand(lines_df, journal(), FORECAST_START).collect()
    ] == approx([3] * 7)


def test_segments_are_compact_and_numbered_by_lowest_shop_id(spark, sample_dir):
    shops = np.array(values(queries.shop_segments(spark, sample_dir)))
    expected_features = fetch_sql_rows(
        """SELECT shop, count(*) / count(DISTINCT receipt), sum(line_amount) / count(DISTINCT receipt),
                  count(*) FILTER (line_discount > 0) / count(*)
           FROM (SELECT *, (oper_day, till, shift, receipt_no) AS receipt FROM receipt_lines)
           WHERE shop IS NOT NULL GROUP BY shop ORDER BY shop""",
        sample_dir,
    )
    assert shops[:, :4] == approx(np.array(expected_features))
    points, segments = shops[:, 1:4], shops[:, 4].astype(int)
    assert list(dict.fromkeys(segments)) == [0, 1, 2, 3]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(4)
        ]
    )
    assert list(distances.argmin(axis=0)) == list(segments)
    assert distances.min(axis=0).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [([5, None, 5], [0, 1, 0]), ([900, 1, 2, 300, 600, 901], [0, 1, 1, 2, 3, 0])],
)
def test_segments_handle_few_shops_and_constant_features(amounts, expected):
    lines_df = lines(
        {"shop": None},
        *[{"shop": shop, "line_amount": amount} for shop, amount in enumerate(amounts)],
    )
    assert values(shop_segments(lines_df), "shop", "segment") == list(
        enumerate(expected)
    )


def test_offers_exclude_past_purchases_are_ranked_and_beat_random_baseline(
    spark, data_dir
):
    cards = fetch_sql_rows(
        f"""SELECT card_number, list(DISTINCT goods_code) FILTER (sale_time < '{CAMPAIGN_START}') AS before,
                   coalesce(list(DISTINCT goods_code) FILTER (sale_time >= '{CAMPAIGN_START}'), [])
            FROM line_discounts
            WHERE card_number IS NOT NULL AND goods_code IS NOT NULL AND promo_code IS DISTINCT FROM 'ROUND'
            GROUP BY card_number HAVING before IS NOT NULL""",
        data_dir,
    )
    assortment = {goods for _, past_goods, _ in cards for goods in past_goods}
    offers = values(queries.card_offer_recommendations(spark, data_dir))
    baseline_hits = 0
    for card, past_goods, future_goods in cards:
        candidates = assortment - set(past_goods)
        card_offers = [offer[1:] for offer in offers if offer[0] == card]
        assert [rank for rank, *_ in card_offers] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({goods for _, goods, *_ in card_offers} & candidates) == len(
            card_offers
        )
        assert all(
            offer[2] >= next_offer[2]
            for offer, next_offer in zip(card_offers, card_offers[1:])
        )
        assert all(
            bought == (goods in future_goods) for _, goods, _, bought in card_offers
        )
        baseline_hits += (
            len(card_offers)
            * len(candidates.intersection(future_goods))
            / max(len(candidates), 1)
        )
    assert (
        len(assortment) < 200 or sum(offer[-1] for offer in offers) >= 2 * baseline_hits
    )


def test_candidate_pruning_preserves_top_k_offers(spark, sample_dir):
    discounts_df = Tables(spark, sample_dir).discounts
    unpruned_df = recommend_offers(discounts_df, CAMPAIGN_START, k=1000).filter(
        "rank <= 3"
    )
    pruned_df = recommend_offers(
        discounts_df.filter(F.to_date("sale_time") < CAMPAIGN_START),
        CAMPAIGN_START,
        k=3,
    )
    assert_same_table(pruned_df.toArrow(), unpruned_df.toArrow())


def test_propensity_separates_returning_cards_and_is_calibrated(spark, data_dir):
    cards = values(queries.card_return_propensity(spark, data_dir))
    assert [card[:4] for card in cards] == fetch_sql_rows(
        f"""SELECT card_number, count(DISTINCT age) FILTER (age > 0) AS visits, min(age) FILTER (age > 0),
                   bool_or(age BETWEEN -13 AND 0)
            FROM (SELECT *, DATE '{CAMPAIGN_START}' - sale_time::DATE AS age FROM line_discounts)
            WHERE card_number IS NOT NULL GROUP BY ALL HAVING visits > 0 ORDER BY ALL""",
        data_dir,
    )
    returned, probability = (np.array([card[i] for card in cards]) for i in (3, 4))
    assert ((probability >= 0) & (probability <= 1)).all()
    if len(cards) >= 300:
        assert (probability[returned][:, None] > probability[~returned]).mean() >= 0.70
        assert probability.mean() == approx(returned.mean(), abs=0.15)


def test_future_visits_do_not_leak_into_propensity(spark, sample_dir):
    discounts_df = Tables(spark, sample_dir).discounts
    with_future, without_future = (
        predict_return_propensity(df, CAMPAIGN_START).drop("returned").toArrow()
        for df in (
            discounts_df,
            discounts_df.filter(F.to_date("sale_time") < CAMPAIGN_START),
        )
    )
    assert_same_table(with_future, without_future)


def test_most_known_mechanics_are_inferred_correctly(spark, data_dir):
    rows = values(queries.missing_mechanic_inference(spark, data_dir))
    assert [row[:3] for row in rows] == fetch_sql_rows(
        """SELECT promo_code, count(*),
                  (SELECT mechanic FROM promo_dictionary n WHERE n.promo_code = d.promo_code AND mechanic NOTNULL
                   GROUP BY mechanic ORDER BY count(*) DESC, mechanic LIMIT 1)
           FROM line_discounts d WHERE promo_code IS NOT NULL GROUP BY promo_code ORDER BY promo_code""",
        data_dir,
    )
    labelled = [
        (label, predicted) for _, _, label, predicted in rows if label is not None
    ]
    assert {row[3] for row in rows} <= {label for label, _ in labelled}
    assert (
        len(labelled) < 100
        or np.mean([label == predicted for label, predicted in labelled]) >= 0.75
    )


def test_mechanic_inference_excludes_own_label():
    discounts_df = discounts({"promo_code": "A"}, {"promo_code": "B"})
    assert values(
        infer_mechanics(discounts_df, dictionary((1, "A", None, "n+1", None)))
    ) == [
        ("A", 1, "n+1", None),
        ("B", 1, None, "n+1"),
    ]


def test_synthetic_promotion_effects_are_recovered():
    """Tea (1) sells 3 units instead of 1 for a week, cannibalising coffee (2) by 30% of the uplift and lifting cake (3)."""
    start = date(2025, 3, 1)
    line_rows, discount_rows = [], []
    for n in range(35):
        day = {"oper_day": start + timedelta(n)}
        is_promo = 14 <= n < 21
        is_post_promo_dip = 21 <= n < 23
        units = 3 if is_promo else 0 if is_post_promo_dip else 1
        columns = (
            "receipt_no",
            "goods_code",
            "depart_number",
            "line_qty",
            "line_amount",
        )
        daily_lines = [
            (1, 1, "drinks", units, units * (80 if is_promo else 100)),
            (1, 3, "bakery", 1, 40 + 10 * is_promo),
            (2, 2, "drinks", 1, 200 - 42 * is_promo),
            (2, 3, "bakery", 1, 40),
        ]
        line_rows += [dict(zip(columns, line), **day) for line in daily_lines]
        discount_rows += (
            [
                {
                    "sale_time": f"{day['oper_day']} 12:00",
                    "goods_code": 1,
                    "promo_code": "J",
                }
            ]
            * 2
            * is_promo
        )
    terms = {"item_id": 1, "previous_price": 100, "promo_cost": 50, "last_cost": 60}
    journal_df = journal(
        {**terms, "journal_from": "2025-03-15", "journal_to": "2025-03-21"},
        {
            **terms,
            "journal_id": "never ran",
            "journal_from": "2025-03-01",
            "journal_to": "2099-12-31",
        },
    )
    effects_df = net_incremental_effect(
        lines(*line_rows, {"goods_code": None}), discounts(*discount_rows), journal_df
    )
    uplift = 7 * 140
    stock_up = 2 * -100
    cannibalised = 7 * -42
    basket = 7 * 10
    margin = 7 * (3 * 30 - 40) + 2 * -40 + 0.4 * (cannibalised + basket)
    [(journal_id, items, *amounts, status)] = values(effects_df)
    assert (journal_id, items, status) == ("J", 1, "estimated")
    expected_effects = [uplift, stock_up, cannibalised, basket]
    assert list(map(float, amounts)) == approx(
        [*expected_effects, sum(expected_effects), margin, 0, 0]
    )


def test_journals_without_period_or_baseline_days_report_fallback_status():
    days = [date(2025, 3, 1) + timedelta(n) for n in range(20)]
    line_rows = [
        {"oper_day": day, "goods_code": 1, "line_amount": 40 if day == days[-1] else 10}
        for day in days
    ]
    line_rows += [{"oper_day": day, "goods_code": 2, "line_amount": 13} for day in days]
    discount_rows = [
        {"sale_time": str(days[-1]), "goods_code": i, "promo_code": f"J{i}"}
        for i in (1, 2, 3, 4)
    ]
    open_ended = {"journal_from": "2025-01-01", "journal_to": "2099-12-31"}
    periods = [{}, open_ended, open_ended, {**open_ended, "journal_from": "2025-06-01"}]
    journal_df = journal(
        *[
            {"journal_id": f"J{i}", "item_id": i, **period}
            for i, period in enumerate(periods, 1)
        ]
    )
    effects_df = net_incremental_effect(
        lines(*line_rows), discounts(*discount_rows), journal_df
    )
    assert values(effects_df, "journal_id", "uplift_sales", "status") == [
        ("J1", 30, "observed_period"),
        ("J2", 20 * 3, "department_baseline"),
        ("J3", None, "no_baseline"),
        ("J4", None, "not_running"),
    ]


def test_effects_cover_all_journals_with_discounts_and_sum_to_net_sales(
    spark, data_dir
):
    effects = queries.promo_net_incremental_effect(spark, data_dir).collect()
    used_journals_sql = "SELECT DISTINCT journal_id FROM promo_journal SEMI JOIN line_discounts ON promo_code = journal_id"
    assert sorted(row[:1] for row in effects) == sorted(
        fetch_sql_rows(used_journals_sql, data_dir)
    )
    assert np.mean([row.basket_sales != 0 for row in effects]) > 0.8
    for row in effects:
        if row.status not in ("not_running", "no_baseline"):
            assert None not in row[:8]
            assert float(row.net_sales) == approx(float(sum(row[2:6])), abs=0.03)


@pytest.mark.parametrize(
    ("min_quiet_days", "method"), [(3, "poisson_regression"), (4, "level_only")]
)
def test_forecast_reports_fit_method(caplog, min_quiet_days, method):
    lines_df = lines(*[{"oper_day": FORECAST_START - timedelta(n)} for n in (1, 2, 3)])
    assert (
        forecast_demand(lines_df, journal(), FORECAST_START, min_quiet_days)
        .first()
        .fitted_by
        == method
    )
    assert ("No article has 4 quiet days" in caplog.text) == (method == "level_only")


@pytest.mark.parametrize(
    ("min_examples", "method"), [(1, "logistic_regression"), (2, "visit_rate")]
)
def test_propensity_reports_fit_method(caplog, min_examples, method):
    discounts_df = discounts(
        {"card_number": "A"},
        {"card_number": "B"},
        {"card_number": "B", "sale_time": "2025-03-20"},
    )
    assert (
        predict_return_propensity(
            discounts_df, CAMPAIGN_START, min_examples=min_examples
        )
        .first()
        .fitted_by
        == method
    )
    assert ("visit rate is used" in caplog.text) == (method == "visit_rate")
