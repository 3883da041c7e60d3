"""Small synthetic tables covering edge cases: nulls, duplicates, ties, refunds and sentinel dates.

Values are drawn from low-cardinality domains to force key collisions and hit boundary conditions.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillfold.sources import schemas

SCHEMAS = {
    "receipt_lines": schemas.RECEIPT_LINES,
    "line_discounts": schemas.LINE_DISCOUNTS,
    "receipt_feed": schemas.FEED_FILES,
    "discount_feed": schemas.FEED_FILES,
    "promo_dictionary": f"{schemas.PROMO_DICTIONARY}, remark string",
    "promo_journal": schemas.PROMO_JOURNAL,
    "goods_catalog": schemas.GOODS_CATALOG,
    "receipt_cards": schemas.RECEIPT_CARDS,
}

_START_TIME = datetime(2025, 3, 1)
_GOODS_CODES = [0, 1, 2, 3, 4, 5, 6, 70, 2**40]
_JOURNAL_IDS = ["J1", "J2", "J3", "J4", "J5", "J6", "J7", "J8"]
_PROMO_CODES = [*_JOURNAL_IDS[:6], "j1", "J1 ", "", "ROUND", "TICKET", "MARKDOWN"]
_NAMES = [
    "Tea",
    "tea ",
    "Tee",
    "Te",
    "Чай",
    "Чаи\N{COMBINING BREVE}",
    "Ча\N{NO-BREAK SPACE}й",
    "\N{TEACUP WITHOUT HANDLE}",
    "\N{WINE GLASS}",
    "a/b=%c",
    'x,"y"\\\r\nz',
    "",
    " ",
]
_AMOUNTS = ["-10.01", "0.00", "0.01", "9.99", "10.00", "33.33", "700.00"]

_RECEIPT_FILES = [
    "",
    "not xml",
    "<purchases/>",
    '<purchase shop="1" operDay="2025-03-03"><positions><position amount="1"/></positions></purchase>',
    """<?xml version="1.0" encoding="UTF-8"?>\r\n<export><purchases>
    <!-- <purchase shop="9"><positions><position amount="9"/></positions></purchase> -->
    <purchase shop='007' cash="1.0" shift=" 2 " number="3" operDay="2025-03-03+03:00" fiscalDocNum="a&amp;b"
              amount="12.005" order="5" note="x/> y='z'">
      <extra><positions><position goodsCode="1" amount="1,5" count="1.0005" barCode=" 1 "/></positions></extra>
      <positions><position order="2" cash="8" goodsCode="SET-A" amount="2"></position>
        <group><position amount="99"/></group><![CDATA[<purchase></purchase>]]></positions>
      <voided><position amount="98"/></voided>
    </purchase >
    <purchase shop="1" operDay="2025-02-30"/>
    <purchase shop="1" cash="1" shift="1" number="1" operDay="2025-03-02" amount="">
      <positions><position order="1" goodsCode="12.5" amount="99999999999999999"/></positions></purchase>
    </purchases></export>""",
    """<purchases><purchase shop="1" note="a & b"><positions><position amount="3"/></positions></purchase>
    <purchase shop="2"><positions><position amount="4"/></positions>
    <purchase shop="3"><positions><position amount="5"/></positions></purchase>
    <purchase shop="4"><positions><position amount="6"/><position amo""",
]
_DISCOUNT_FILES = [
    "",
    '<purchases><purchase shop="1"><discount positionId="1"/></purchase>',
    """<purchases><purchase shop="7" cash="1" shift="2" number="3" saletime="2025-03-03T23:59:00-11:00">
    <discount positionId="5" goodCode="1" AdvertActExternalCode="J1" quantity="2" amount="1"/>
    <a><discounts><discount positionId="5" goodCode="1.0" AdvertActExternalCode="TICKET" card-number=""/>
    <discount positionId="2" cash="8" AdvertActExternalCode="ROUND"/></discounts></a></purchase>
    <discount positionId="9"/><purchase/></purchases>""",
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines, discounts = _generate_sales(rng)
    return {
        "receipt_lines": _inject_nulls_and_duplicates(rng, lines, keep=["loaded_at"]),
        "line_discounts": _inject_nulls_and_duplicates(
            rng, discounts, keep=["loaded_at"]
        ),
        "receipt_feed": _build_feed_rows(_RECEIPT_FILES),
        "discount_feed": _build_feed_rows(_DISCOUNT_FILES),
        "promo_dictionary": [
            *_inject_nulls_and_duplicates(
                rng, _generate_dictionary_entries(rng), keep=[]
            ),
            {},
            {"goods_code": 1, "promo_name": "x"},
        ],
        "promo_journal": _inject_nulls_and_duplicates(
            rng,
            _generate_promo_journal(rng),
            keep=["project_id", "journal_id", "recid", "recid16"],
        ),
        "goods_catalog": [
            {"goods_code": goods_code, "category": rng.choice(["a", "A", None])}
            for goods_code in _GOODS_CODES[1:]
        ],
        "receipt_cards": _inject_nulls_and_duplicates(
            rng, _generate_card_scans(rng, lines), keep=["loaded_at"]
        ),
    }


def _generate_card_scans(rng: random.Random, lines: list[dict]) -> list[dict]:
    return [
        {
            **line,
            "card_number": rng.choice("AAAAaBCDEFGHIJ"),
            "scanned_at": _START_TIME + timedelta(rng.randrange(2)),
        }
        for line in rng.sample(lines, 200)
    ]


def _inject_nulls_and_duplicates(
    rng: random.Random, rows: list[dict], keep: list[str]
) -> list[dict]:
    with_nulls = [
        {
            name: value
            for name, value in row.items()
            if name in keep or rng.random() > 0.03
        }
        for row in rows
    ]
    with_duplicates = with_nulls + rng.sample(with_nulls, len(with_nulls) // 10)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _build_feed_rows(xml_texts: list[str]) -> list[dict]:
    """Return two rows per file. Redeliveries have a lower id, and the fourth file, if any, is renamed on redelivery."""
    return [
        {
            "file_id": 100 - index,
            "file_name": f"{index % len(xml_texts) if index != len(xml_texts) + 3 else 'again'}.xml",
            "received_at": _START_TIME + timedelta(days=index // 2),
            "xml_text": xml_text,
        }
        for index, xml_text in enumerate(xml_texts * 2)
    ]


def _generate_sales(rng: random.Random) -> tuple[list[dict], list[dict]]:
    choice = rng.choice
    lines, discounts = [], []
    for _ in range(260):
        day = _START_TIME + timedelta(days=rng.randrange(0, 44, choice([2, 8])))
        paid_at = day + timedelta(minutes=choice([150, 720, 735, 750, 780, 1445]))
        loaded_at = paid_at + timedelta(hours=choice([-1, 0, 15, 15, 15, 72, 73, 200]))
        shop = choice([0, 1, 1, 2, None])
        receipt_key = {
            "shop": shop,
            "till": 1,
            "shift": choice([1, 2]),
            "receipt_no": rng.randrange(40),
        }
        header = {
            "fiscal_doc": choice(["", "7", "007", str(rng.randrange(200))]),
            "receipt_amount": choice(_AMOUNTS),
        }
        card_number = choice(["", "A", "A", "A", "a", "B", "C", "D", None])
        for line_no, goods_code in enumerate(
            rng.sample(_GOODS_CODES, choice([1, 3, 8, 9])), 1
        ):
            line_key = {**receipt_key, "line_no": line_no, "goods_code": goods_code}
            prices = {
                name: choice(_AMOUNTS)
                for name in (
                    "unit_price",
                    "line_discount",
                    "net_unit_price",
                    "line_amount",
                )
            }
            lines.append(
                {
                    **line_key,
                    **header,
                    **prices,
                    "receipt_discount": choice(["0.00", "0.01"]),
                    "oper_day": day.date(),
                    "line_qty": choice(
                        ["-1", "0", "0.333", "1", "1", "1", "1", "2", "2", "2"]
                    ),
                    "vat_rate": choice([10, 20]),
                    "vat_amount": choice(["0.00", "0.91", "1.67"]),
                    "depart_number": str(goods_code % 2),
                    "bar_code": choice(
                        ["", str(goods_code), str(goods_code + 1 - (goods_code == 3))]
                    ),
                    "date_commit": paid_at,
                    "loaded_at": loaded_at,
                }
            )
            discounts += [
                {
                    **line_key,
                    "sale_time": paid_at,
                    "promo_code": choice(_PROMO_CODES),
                    "promo_qty": choice(["-3", "0", "1", "2", "5"]),
                    "discount_amount": choice(_AMOUNTS),
                    "card_number": card_number,
                    "advert_type": choice(["PRICE", "TILL"]),
                    "loaded_at": loaded_at
                    + timedelta(hours=choice([-73, -72, 0, 0, 0, 0, 72, 73])),
                }
                for _ in range(choice([0, 0, 1, 1, 3]))
            ]
    return lines, discounts


def _generate_dictionary_entries(rng: random.Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "goods_code": choice(_GOODS_CODES),
            "promo_code": promo_code,
            "promo_name": {"ROUND": "Rounding", "TICKET": "Ticket"}.get(
                promo_code, choice(_NAMES)
            ),
            "mechanic": choice(["percent", "coupon", "n+1", ""]),
            "product_name": choice(_NAMES),
            "remark": choice(_NAMES),
        }
        for promo_code in _PROMO_CODES[1:] * 6
    ]


def _generate_promo_journal(rng: random.Random) -> list[dict]:
    choice = rng.choice
    periods = [
        (0, 9),
        (10, 12),
        (12, 12),
        (30, 20),
        (24, 27_000),
        (-45_000, 2),
        (16, 19),
        (16, 38),
    ]
    rows = []
    for index, (journal_id, offsets) in enumerate(zip(_JOURNAL_IDS, periods)):
        start, end = (
            _START_TIME + timedelta(days=offset, hours=choice([0, 9]))
            for offset in offsets
        )
        rows += [
            {
                **{
                    name: choice(_NAMES)
                    for name in ("project_name", "item_name", "placement", "offer_name")
                },
                **{
                    name: choice(["A", "a"])
                    for name in ("buyer_group", "channel", "project_group")
                },
                **{
                    name: choice(_AMOUNTS)
                    for name in (
                        "promo_value",
                        "previous_price",
                        "promo_cost",
                        "last_cost",
                    )
                },
                **{
                    name: choice([-1, 0, 0, 2])
                    for name in ("qty_min", "qty_max", "recid24", "recid32", "recid44")
                },
                **{
                    "project_id": f"P{index % 3}",
                    "recid": index % 3,
                    "from_date": start,
                    "to_date": end,
                },
                **{
                    "journal_id": journal_id,
                    "recid16": index,
                    "journal_from": start,
                    "journal_to": end,
                },
                "description": choice(
                    [
                        "2+1",
                        "3 +\t1 free",
                        "A+B",
                        "\N{FULLWIDTH DIGIT TWO}+1",
                        "-10%",
                        "",
                    ]
                ),
                "item_id": item_id,
                "journalnameid": "CARD" if index % 2 else "PCT",
                "setaccount": choice([float("nan"), 0.1]),
            }
            for item_id in rng.sample(_GOODS_CODES, 4) * 2
        ]
    return rows
