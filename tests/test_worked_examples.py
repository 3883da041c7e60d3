"""Tests for the calendar, audit and analytics queries, using small inputs and hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from math import log

import pytest
from pytest import approx

from tests.awkward import write_tables
from tests.support import DISCOUNT_DEFAULTS, LINE_DEFAULTS
from tillfold.catalog import get_all_queries

DEFAULTS = {
    "receipt_lines": LINE_DEFAULTS,
    "line_discounts": DISCOUNT_DEFAULTS,
    "receipt_cards": LINE_DEFAULTS,
    "promo_journal": {
        "project_id": "P",
        "journal_id": "J",
        "recid": 1,
        "recid16": 1,
        "item_id": 100,
    },
}


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in values]


def day(number: int) -> str:
    """Return the ISO date for a day number in March 2025, overflowing into April. Day 3 is a Monday."""
    return str(date(2025, 2, 28) + timedelta(number))


PERIODS = rows(
    "journal_id journal_from journal_to",
    ("A", day(1), day(2)),
    ("B", day(2), day(3)),
    ("C", day(6), day(6)),
    ("D", day(9)),
)
BASKETS = [
    {"receipt_no": i, "goods_code": code}
    for i in range(25)
    for code in ([1, 2, 2] if i < 20 else [3])
]
UPLIFT_TABLES = {
    "promo_journal": rows(
        "placement",
        ("aisle",),
        ("aisle",),
        (None,),
        journal_from=day(5),
        journal_to=day(6),
    ),
    "receipt_lines": rows(
        "oper_day line_qty",
        (day(1), 1),
        (day(2), 3),
        (day(5), 6),
        (day(6), 10),
        (day(8), 1),
    ),
}
STACKED_PROMO_TABLES = {
    "receipt_lines": rows(
        "receipt_no goods_code line_amount", (1, 100, 10), (1, 200, 30), (2, 100, 20)
    ),
    "line_discounts": rows(
        "promo_code discount_amount", ("A", 1), ("A", 1), ("B", -1), ("ROUND", 5)
    ),
}

# Query name -> (input tables, expected rows).
EXAMPLES = {
    "journal_items": (
        {
            "promo_journal": rows(
                "to_date item_name placement",
                (f"{day(9)} 10:00", "Tea", "a"),
                (day(9), "Tea"),
                (day(16),),
            )
        },
        [
            ("P", None, day(9), None, None, None, "J", "Tea"),
            ("P", None, day(16), None, None, None, "J", None),
        ],
    ),
    "item_offer_terms": (
        {
            "promo_journal": rows(
                "item_name description offer_name qty_min qty_max",
                ("Bun", "2 + 1", "Gift", 3, 0),
                ("Egg", "3+1", None, -1, 9),
                ("Tea", "A+1", "x"),
                ("Tea", None, "y"),
                previous_price=5,
                promo_value=4,
            )
        },
        [
            ("Bun", "2 + 1 Gift", None, 3, None, 4),
            ("Egg", "3+1", None, None, 9, 4),
            ("Tea", None, 5, None, None, 4),
        ],
    ),
    "project_overview": (
        {
            "promo_journal": rows(
                "project_id from_date to_date channel item_name",
                ("P", "2025-05-04 23:00", "2025-05-05", "b", "Tea"),
                ("P", None, "2025-05-10", "B", "tea"),
                ("Q",),
            )
        },
        [
            ("P", None, "2025-05-04", "2025-05-10", None, "B", 5, 7, 7, 2),
            ("Q", *[None] * 8, 0),
        ],
    ),
    "project_items": (
        {
            "promo_journal": rows(
                "item_name description placement",
                ("Tea", "2+1", "till"),
                ("Tea", "-5%", "Aisle"),
                (None,),
                journal_from=day(4),
                previous_price=87.9,
                qty_max=0,
            )
        },
        [
            ("P", "Tea", day(4), 2, None, None, "-5%", None, "87.90", "Aisle, till"),
            ("P", "Tea", day(4), 2, None, None, "2+1", None, "2+1", "Aisle, till"),
            ("P", None, day(4), 2, None, None, None, None, "87.90", ""),
        ],
    ),
    "project_outline": (
        {
            "promo_journal": rows(
                "project_id from_date journal_id project_name",
                ("Q", day(1), "J"),
                ("P", None, "J"),
                ("P", day(5), "J", "b"),
                ("P", f"{day(5)} 09:00", "K", "a"),
            )
        },
        [
            (1, "P", "a", day(5), None, None, 2),
            (2, "P", None, None, None, None, 1),
            (3, "Q", None, day(1), None, None, 1),
        ],
    ),
    "daily_promo_load": (
        {"promo_journal": PERIODS},
        [
            (day(number), None, 1, journals, 1)
            for number, journals in ((1, 1), (2, 2), (3, 1), (6, 1))
        ],
    ),
    "overlapping_promotions": (
        {"promo_journal": PERIODS},
        [(100, "A", "B", day(2), day(2), 1)],
    ),
    "item_promo_spells": (
        {"promo_journal": PERIODS},
        [(100, day(1), day(3), 3, 2, None), (100, day(6), day(6), 1, 1, 2)],
    ),
    "journal_plan_tables": (
        {
            "promo_journal": rows(
                "recversion to_date channel recid32 promo_value",
                (1, day(30), "z", 7, 4),
                (2, day(9), "a", 7, 5),
                (2, day(16), "b"),
                (None, day(31)),
            )
        },
        [
            ("item", 7, 1, None, None, 3, "promo_value"),
            ("journal", 1, 1, None, None, 2, ""),
            ("project", 1, None, 2, day(16), 5, "channel to_date"),
        ],
    ),
    "receipt_reconciliation": (
        {
            "receipt_lines": rows(
                "receipt_no receipt_amount",
                (1, 5),
                (2, 5),
                (2, 5),
                (3,),
                line_amount=5,
                receipt_discount=0,
            )
        },
        [
            (day(3), 1, 1, 1, 2, f"{day(4)} 03:00:00", 2, 5, 10, 0, 0),
            (day(3), 1, 1, 1, 3, f"{day(4)} 03:00:00", 1, None, 5, 0, 0),
        ],
    ),
    "fiscal_number_reuse": (
        {
            "receipt_lines": rows(
                "shop fiscal_doc receipt_amount",
                (1, "7", 5),
                (1, "7", 5),
                (None, "7", 8),
                (3, "007", 9),
            )
        },
        [("7", 2, 1, 1, 8)],
    ),
    "delivery_lateness": (
        {
            "receipt_lines": rows(
                "receipt_no loaded_at",
                (1, day(4)),
                (1, day(9)),
                (2, day(4)),
                (3, day(4)),
                (4, day(6)),
            )
        },
        [(1, 1, 3, 1, 0.75), (1, 3, 1, 0, 1)],
    ),
    "discount_reconciliation": (
        {
            "receipt_lines": rows("line_no line_discount", (1, 5), (2, 3)),
            "line_discounts": rows("line_no discount_amount", (1, 2), (1, 3), (3, 3)),
        },
        [(day(3), 1, 3, 2, 8, 8, 6)],
    ),
    "lost_discounts": (
        {
            "receipt_lines": [{}],
            "line_discounts": rows(
                "sale_time line_no", (day(3), 1), (day(4), 1), (day(4), 2), (day(5), 1)
            ),
        },
        [
            (f"{day(number)} 00:00:00", 1, 1, 1, 1, line_no, 100, None, None, reason)
            for number, line_no, reason in (
                (4, 1, "after_midnight"),
                (4, 2, "line_missing"),
                (5, 1, "receipt_missing"),
            )
        ],
    ),
    "dictionary_coverage": (
        {
            "line_discounts": rows(
                "goods_code promo_code",
                *zip([1, 2, 2, 3, 4, 4], "AAAAAa"),
                discount_amount=2,
            ),
            "promo_dictionary": rows(
                "goods_code promo_name", *zip([1, 2, 2, 3, 3], "xxxxy"), promo_code="A"
            ),
        },
        [
            (2, "A", 2, "repeated", True, 2, 4),
            (3, "A", 2, "conflicting", True, 1, 2),
            (4, "A", 0, "missing", True, 1, 2),
            (4, "a", 0, "missing", False, 1, 2),
        ],
    ),
    "product_name_near_duplicates": (
        {
            "promo_dictionary": rows(
                "product_name",
                ("Red tea",),
                (" red\xa0 TEA",),
                ("Milk",),
                ("Mlk",),
                ("Mlik.",),
            )
        },
        [(" red\xa0 TEA", "Red tea", 0), ("Milk", "Mlk", 1)],
    ),
    "discounts_outside_plan": (
        {
            "promo_journal": rows(
                "qty_min qty_max", (2, 4), journal_from=day(1), journal_to=day(3)
            ),
            "line_discounts": rows(
                "promo_code promo_qty goods_code sale_time",
                ("J", -4),
                ("J", None),
                ("J", 1),
                ("J", 5),
                ("J", 9, 7),
                ("J", 9, 100, day(4)),
                ("j",),
                ("TICKET",),
                discount_amount=3,
            ),
        },
        [
            ("J", 1, reason, 1, 3)
            for reason in (
                "above_maximum",
                "below_minimum",
                "outside_period",
                "unlisted_goods",
            )
        ]
        + [("j", 1, "unknown_journal", 1, 3)],
    ),
    "missed_promo_discounts": (
        {
            "promo_journal": rows(
                "journal_id journalnameid",
                ("C", "CARD"),
                ("P", "PCT"),
                journal_from=day(1),
                journal_to=day(3),
            ),
            # Shop 2's sale has no card scan, so it is not eligible for the card-only promotion.
            "receipt_lines": rows(
                "shop receipt_no line_discount",
                (1, 1, 2),
                (1, 2, 0),
                (2, 1, 0),
                line_amount=9,
            ),
            "receipt_cards": rows(
                "receipt_no card_number", (1, "x"), (2, "x"), (2, "y")
            ),
        },
        [("C", 1, True, 2, 1, 9), ("P", 1, False, 2, 1, 9), ("P", 2, False, 1, 1, 9)],
    ),
    "mistyped_promo_codes": (
        {
            "promo_journal": [{}],
            "line_discounts": rows(
                "promo_code", *zip(["J", "j ", "j ", "Round", "K"]), discount_amount=1
            ),
        },
        [("Round", "ROUND", 1, 1), ("j ", "J", 2, 2)],
    ),
    "previous_price_check": (
        {
            "promo_journal": rows("previous_price", (10,), journal_from=day(32)),
            "receipt_lines": rows(
                "oper_day unit_price",
                (day(1), 50),
                (day(2), 9),
                (day(31), 7),
                (day(31), 8),
                (day(32), 60),
            ),
        },
        [("J", 100, day(32), 10, 7, 9, 8, True)],
    ),
    "promo_sales_cube": (
        {"receipt_lines": rows("shop line_amount", (1, 10), (2, 30))},
        [
            (level, None if level & 4 else day(3), shop, None, sales, 0, receipts)
            for level in range(8)
            for shop, sales, receipts in (
                [(None, 40, 2)] if level & 2 else [(1, 10, 1), (2, 30, 1)]
            )
        ],
    ),
    "top_goods_per_promo": (
        {
            "receipt_lines": rows(
                "goods_code line_amount", *zip(range(6), [10, 10, 10, 10, 10, 50])
            ),
            "line_discounts": rows("goods_code", *zip([*range(6), 5]), promo_code="A"),
        },
        [
            ("A", 1, 5, 50, 0.5),
            *[("A", goods_code + 2, goods_code, 10, 0.1) for goods_code in range(4)],
        ],
    ),
    "stacked_promo_attribution": (
        STACKED_PROMO_TABLES,
        [("A", 1, 1, 6.67), ("B", 1, 1, 3.33), (None, 2, 0, 50)],
    ),
    "promo_basket_halo": (
        STACKED_PROMO_TABLES,
        [(code, 1, 10, 30, 40, 40 / 30) for code in "AB"],
    ),
    "promo_plan_vs_actual": (
        {
            **STACKED_PROMO_TABLES,
            "promo_journal": rows(
                "journal_id promo_value promo_cost", ("A", 11, 6), ("A", 9, 7), ("Z", 5)
            ),
        },
        [("A", 100, 11, 7, 1, 10, 1, 10, 3), ("Z", 100, 5, None, 0, 0, 0, None, None)],
    ),
    "promo_uplift": (UPLIFT_TABLES, [("J", 100, 2, 2, 1, 8, 2, 1, 4)]),
    "placement_uplift": (UPLIFT_TABLES, [("aisle", 1, 16, 4, 4)]),
    "ticket_repeat_purchase": (
        {
            "line_discounts": rows(
                "sale_time promo_code",
                (day(3), "TICKET"),
                (day(3),),
                (day(17),),
                (day(32),),
                card_number="x",
            )
        },
        [(day(3), True, 1, 1, 1, 14), (day(17), False, 1, 0, 0, None)],
    ),
    "promo_cohort_retention": (
        {
            "line_discounts": rows(
                "card_number sale_time advert_type",
                ("x", day(4), "A"),
                ("y", day(9), "A"),
                ("y", day(17), "B"),
            )
        },
        [(day(3), "A", 0, 2, 2, 1), (day(3), "A", 2, 1, 2, 0.5)],
    ),
    "basket_pair_affinity": (
        {"receipt_lines": BASKETS},
        [(1, 2, 20, 20, 20, 1, 1, 1.25)],
    ),
    "frequent_baskets": ({"receipt_lines": BASKETS}, [("1,2", 2, 20)]),
    # Item 3 is an isolated node, so its PageRank score satisfies s = 0.05 + 0.85 * s / 3.
    "goods_basket_rank": (
        {"receipt_lines": BASKETS},
        [(1, 1, 20 / 43), (2, 1, 20 / 43), (3, 0, 3 / 43)],
    ),
    "shelf_price_history": (
        {
            "receipt_lines": rows(
                "oper_day unit_price",
                (day(1), 5),
                (day(3), 5),
                (day(3), 4),
                (day(7), 4),
                (day(8), 0),
            )
        },
        [(1, 100, day(1), day(6), 5, None, 2), (1, 100, day(7), None, 4, 5, 1)],
    ),
    "goods_abc_classes": (
        {
            "receipt_lines": rows(
                "goods_code line_amount line_discount",
                (1, 5, 1),
                (2, 80),
                (3, 15),
                (4, -9),
            )
        },
        [
            (1, 3, 5, 1, 1, "C", 0.2),
            (2, 1, 80, 0, 0.8, "A", 0),
            (3, 2, 15, 0, 0.95, "B", 0),
        ],
    ),
    "product_identity_groups": (
        {
            "receipt_lines": rows(
                "goods_code bar_code",
                (3, "a"),
                (2, "a"),
                (2, "b"),
                (5, "b"),
                (8, ""),
                (9, ""),
            )
        },
        [(2, 2, 3), (3, 2, 3), (5, 2, 3), (8, 8, 1), (9, 9, 1)],
    ),
    "promo_share_trend": (
        {
            "receipt_lines": rows(
                "oper_day line_amount", (day(3), 10), (day(9), 30), (day(10), 5)
            ),
            "line_discounts": rows("promo_code", ("A",), ("B",)),
        },
        [
            (1, day(3), 10, 10, 1, 1, None),
            (1, day(9), 30, 0, 0, 0.25, None),
            (1, day(10), 5, 0, 0, 0, 1),
        ],
    ),
    "shop_day_discount_outliers": (
        {
            "receipt_lines": rows(
                "oper_day line_discount",
                *zip(map(day, range(15)), [*[9, 10] * 5, *[11] * 4, 30]),
                line_amount=100,
            )
        },
        [(1, day(14), 100, 30, 0.3, 0.1, 0.01, 20)],
    ),
    "price_elasticity": (
        {
            "receipt_lines": rows(
                "oper_day line_qty line_amount",
                *[(day(i), *[(16, 80), (4, 40)][i % 2]) for i in range(14)],
            )
        },
        [(100, 14, -2, log(400), 1)],
    ),
    "category_sales_bridge": (
        {
            "receipt_lines": rows(
                "goods_code oper_day line_qty line_amount line_discount",
                (1, day(3), 2, 20.01, 0.03),
                (1, day(10), 1, 12, 1),
                (2, day(9), 1, 5),
                (3, day(16), 1, 7),
                (1, day(24), 1, 99),
            ),
            "goods_catalog": rows("goods_code", (1,), (2,), category="tea"),
        },
        [
            (day(10), "tea", 12, 25.01, -10, 2.97, -0.98, -5),
            (day(10), None, 7, 0, 0, 0, 0, 7),
        ],
    ),
    "card_value_scores": (
        {
            "receipt_lines": rows(
                "receipt_no line_amount loaded_at",
                (1, 99, day(1)),
                (1, 10),
                (2, 10),
                (3, 40),
                line_discount=2,
            ),
            "receipt_cards": rows(
                "receipt_no card_number scanned_at",
                (1, "a", day(3)),
                (1, "z"),
                (2, "a"),
                (3, "a"),
                (3, "b"),
            ),
        },
        [("a", 2, 20, 4, 0.2, 42, 1, 3, 1), ("b", 1, 40, 2, 0.05, 42, 1, 1, 3)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_query(name, data_dir):
        tables = {
            table: [DEFAULTS.get(table, {}) | row for row in data]
            for table, data in EXAMPLES[name][0].items()
        }
        return get_all_queries()[name](spark, write_tables(data_dir, tables)).collect()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }


def simple(value):
    if isinstance(value, list):
        return " ".join(value)
    return (
        str(value)
        if isinstance(value, date)
        else float(value) if isinstance(value, Decimal) else value
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual = sorted(
        results[name].result(),
        key=lambda row: [(value is None, value) for value in row],
    )
    assert [tuple(map(simple, row)) for row in actual] == [
        approx(row) for row in EXAMPLES[name][1]
    ]
