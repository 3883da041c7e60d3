"""Test the report against hand-calculated results for seven synthetic receipt lines."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import assert_same_table, dictionary, discounts, lines, values
from tillfold.report import enrichment, summaries, totals
from tillfold.report.detail import DETAIL_BY_NAME, build_detail_report
from tillfold.report.metrics import metric_lines
from tillfold.report.rules import BY_CODE, BY_NAME
from tillfold.sinks.scratch import materialize
from tillfold.sources.tables import Tables

LINE_COLUMNS = (
    "shop",
    "till",
    "receipt_no",
    "fiscal_doc",
    "receipt_amount",
    "line_no",
    "goods_code",
    "line_qty",
    "unit_price",
    "line_discount",
    "line_amount",
)
LINES = [
    (1, 1, 1, "F1", 230, 1, 100, 2, 100, 20, 180),
    (1, 1, 1, "F1", 230, 2, 200, 1, 50, 0, 50),
    (1, 1, 2, "F2", 134.5, 1, 100, 1, 100, 15, 85),
    (1, 1, 2, "F2", 134.5, 2, 200, 1, 50, 0.5, 49.5),
    (1, 2, 1, "F4", 140, 1, 100, 1, 100, 0, 100),
    (1, 2, 1, "F4", 140, 2, 300, 1, 50, 10, 40),
    (2, 1, 1, "F1", 90, 1, 100, 1, 100, 10, 90),
]
DISCOUNT_COLUMNS = (
    "shop",
    "till",
    "receipt_no",
    "line_no",
    "goods_code",
    "promo_code",
    "promo_qty",
)
DISCOUNTS = [
    (1, 1, 1, 1, 100, "A", 2),
    (1, 1, 2, 1, 100, "A", 1),
    (1, 1, 2, 1, 100, "TICKET", 1),
    (1, 1, 2, 2, 200, "ROUND", 1),
    (1, 2, 1, 2, 300, "X", 1),
    (2, 1, 1, 1, 100, "A", 1),
]
DICTIONARY_ROWS = [
    (100, "A", "Promo A", "percent", "Tea"),
    (100, "TICKET", "Ticket", "coupon", "Tea"),
    (200, "ROUND", "Rounding", "rounding", "Milk"),
]
RATIO_COLUMNS = (
    "discount_share",
    "promo_share_of_shop",
    "item_share_of_promo",
    "avg_promo_price",
)


@pytest.fixture(scope="module")
def enriched():
    lines_df = lines(*[dict(zip(LINE_COLUMNS, row)) for row in LINES])
    discounts_df = discounts(*[dict(zip(DISCOUNT_COLUMNS, row)) for row in DISCOUNTS])
    return materialize(
        enrichment.enrich(lines_df, discounts_df, dictionary(*DICTIONARY_ROWS)), "test"
    )


def test_stacked_discounts_duplicate_line_and_rounding_drops_line(enriched):
    assert values(enriched.filter("receipt_no = 2"), "line_no", "promo_name") == [
        (1, "Promo A"),
        (1, "Ticket"),
    ]
    assert enriched.count() == 7


def test_day_totals(enriched):
    assert values(totals.item_day_totals(enriched).drop("oper_day")) == [
        (1, 100, 450, 3, 50, 4),
        (1, 200, 50, 1, 0, 0),
        (1, 300, 40, 1, 10, 1),
        (2, 100, 90, 1, 10, 1),
    ]
    assert values(totals.promo_day_totals(enriched).drop("oper_day")) == [
        (1, "Promo A", 265, 2),
        (1, "Ticket", 85, 1),
        (2, "Promo A", 90, 1),
    ]


def test_duplicate_fiscal_number_drops_later_receipt(enriched):
    assert values(totals.shop_day_totals(enriched).drop("oper_day")) == [
        (1, Decimal("504.50"), 3)
    ]


def test_ratios(enriched):
    ratios_df = (
        metric_lines(enriched)
        .filter("promo_name = 'Promo A'")
        .select("shop", *RATIO_COLUMNS)
        .distinct()
    )
    assert values(ratios_df) == [
        approx((1, 50 / 450, 265 / 504.5, 450 / 265, 112.5)),
        approx((2, 1 / 9, 0, 1, 90)),
    ]


def test_summaries(enriched):
    assert values(summaries.promo_summary(enriched)) == [
        ("Promo A", "percent", 355, 2, 45),
        ("Ticket", "coupon", 85, 1, 15),
        (None, None, 190, 2, 10),
    ]
    assert values(summaries.product_summary(enriched)) == [
        ("Tea", 440, 5, 106.88, 0.11),
        (None, 190, 1, 50.83, 0.12),
    ]


def test_corrected_rules_count_lines_and_receipts_once(enriched):
    rules = BY_NAME.corrected()
    assert values(totals.item_day_totals(enriched, rules).drop("oper_day"))[0] == (
        1,
        100,
        365,
        3,
        35,
        4,
    )
    assert values(totals.shop_day_totals(enriched, rules).drop("oper_day"))[1] == (
        2,
        90,
        1,
    )
    assert values(summaries.promo_summary(enriched, rules))[0] == (
        "Promo A",
        "percent",
        355,
        3,
        45,
    )
    assert metric_lines(enriched, rules).count() == enriched.count()


def test_detail_report_fills_missing_names_and_applies_custom_headings(enriched):
    detail_df = build_detail_report(
        metric_lines(enriched), headings={"oper_day": "Day"}
    )
    assert detail_df.columns == ["Day", *DETAIL_BY_NAME[1:]]
    assert values(
        detail_df.filter("goods_code = 300"),
        "Day",
        "promo_name",
        "mechanic",
        "product_name",
        "promo_sales",
    ) == [
        (
            "03-03-2025",
            "no promotion",
            "mechanic not given",
            "product without promotion",
            0,
        )
    ]


def test_refunds_and_null_keys_produce_zero_ratios():
    lines_df = lines(
        {"line_amount": -5, "line_discount": -1}, {"goods_code": None, "line_amount": 5}
    )
    discounts_df = discounts({"goods_code": None, "promo_code": "A", "promo_qty": 1})
    metrics_df = metric_lines(enrichment.enrich(lines_df, discounts_df, dictionary()))
    assert values(
        metrics_df, "goods_code", "promo_code", "item_sales", *RATIO_COLUMNS
    ) == [
        (0, "A", 0, 0, 0, 0, 0),
        (100, None, -5, 0, 0, 0, 0),
    ]


def test_discount_after_midnight_does_not_match_its_line():
    late_discount_df = discounts({"sale_time": "2025-03-04 00:10", "promo_code": "A"})
    assert values(
        enrichment.attach_discounts(lines({}), late_discount_df), "promo_code"
    ) == [(None,)]


def test_enrichment_is_independent_of_dictionary_join_order(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    discounted_df = enrichment.attach_discounts(tables.lines, tables.discounts)
    stepwise_df = enrichment.attach_promo_names(discounted_df, tables.dictionary)
    combined_df = enrichment.attach_named_discounts(
        tables.lines, tables.discounts, tables.dictionary
    )
    assert not combined_df.filter(
        F.col("promo_code").isNull() & F.col("promo_name").isNotNull()
    ).isEmpty()
    assert_same_table(combined_df.toArrow(), stepwise_df.toArrow())


@pytest.mark.parametrize("rules", [BY_NAME.corrected(), BY_CODE.corrected()])
def test_corrected_rules_use_latest_delivery_and_keep_rounded_line(rules):
    redelivered = {"line_amount": 9, "loaded_at": "2025-03-09 03:00"}
    lines_df = lines(
        {"line_amount": 5},
        redelivered,
        redelivered,
        {"line_amount": 20},
        {"goods_code": 200, "line_amount": 3},
    )
    discounts_df = discounts(
        {"promo_code": "A"},
        {"promo_code": "TICKET"},
        {"goods_code": 200, "promo_code": "ROUND"},
    )
    dictionary_df = (
        dictionary(*DICTIONARY_ROWS) if rules.promo_col == "promo_name" else None
    )
    metrics_df = metric_lines(
        materialize(
            enrichment.enrich(lines_df, discounts_df, dictionary_df, rules), "test"
        ),
        rules,
    )
    assert values(
        metrics_df, "goods_code", "promo_code", "item_sales", "promo_sales"
    ) == [
        (100, "A", 9, 9),
        (100, "TICKET", 9, 9),
        (200, None, 3, 0),
    ]
