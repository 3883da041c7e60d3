"""Schemas of the input tables, as DDL strings."""

from collections.abc import Collection, Iterable

# One row per raw receipt line, before cleaning. Receipt-level totals are repeated on every line.
RECEIPT_LINES = """
    shop bigint, till bigint, shift bigint, receipt_no bigint, oper_day date, fiscal_doc string,
    receipt_amount decimal(18,2), receipt_discount decimal(18,2), line_no bigint, goods_code bigint,
    line_qty decimal(18,3), unit_price decimal(18,2), line_discount decimal(18,2),
    net_unit_price decimal(18,2), line_amount decimal(18,2), vat_rate decimal(18,2),
    vat_amount decimal(18,2), depart_number string, bar_code string, insert_type string,
    date_commit timestamp_ntz, loaded_at timestamp_ntz
"""

# One row per discount applied to a line; a line can have zero or more.
LINE_DISCOUNTS = """
    shop bigint, till bigint, shift bigint, receipt_no bigint, sale_time timestamp_ntz, line_no bigint,
    goods_code bigint, promo_code string, promo_qty decimal(18,3), discount_amount decimal(18,2),
    card_number string, advert_act_guid string, advert_type string, advert_act_discount_type string,
    is_discount_purchase string, loaded_at timestamp_ntz
"""

# One row per delivered XML file, for either feed.
FEED_FILES = (
    "file_id bigint, file_name string, received_at timestamp_ntz, xml_text string"
)

# Manually maintained name lookup. Intended, but not guaranteed, to be unique on (goods_code, promo_code).
PROMO_DICTIONARY = """
    goods_code bigint, promo_code string, promo_name string, mechanic string, product_name string
"""

# One row per product in the buyers' catalog; `goods_code` is unique.
GOODS_CATALOG = """
    goods_code bigint, goods_name string, depart_number string, category string, substitute_group bigint,
    purchase_cost decimal(18,2)
"""

# One row per loyalty card scan on a receipt, with or without a discount.
RECEIPT_CARDS = """
    shop bigint, till bigint, shift bigint, receipt_no bigint, oper_day date, card_number string,
    scanned_at timestamp_ntz, loaded_at timestamp_ntz
"""

# Planning system export, in source column order. Grain: project x journal x offer line x item x placement.
PROMO_JOURNAL = """
    project_id string, project_name string, to_date timestamp_ntz, from_date timestamp_ntz,
    buyer_group string, channel string, promoperiodid string, pricelistid string, posted bigint,
    project_group string, retailshopgroupid double, createddate timestamp_ntz, createdby string,
    dataareaid string, recversion bigint, recid bigint, journal_to timestamp_ntz,
    journal_from timestamp_ntz, description string, journalnameid string, projid4 string, journal_id string,
    qty_max bigint, promoplaceid double, posted5 bigint, promoperiodid6 string, itembuyergroupid7 string,
    salechanelid8 string, qty_min bigint, banneron bigint, promo_value decimal(18,2), valuetype bigint,
    journaltype bigint, pricelistid9 string, numoflines bigint, systemblocked bigint,
    blockusergroupid double, blockuserid double, sessionlogindate timestamp_ntz, sessionlogintime bigint,
    sessionid bigint, posteduserid double, posteddate timestamp_ntz, relationtype bigint,
    retailshopgroupid10 double, alloweditvalue bigint, projgroupid11 string, createddate12 timestamp_ntz,
    createdby13 string, dataareaid14 string, recversion15 bigint, recid16 bigint, setaccount double,
    price bigint, offer_name string, qty bigint, discpct bigint, ispresent bigint, valuetype18 bigint,
    value19 bigint, journalid20 string, offer_line bigint, fixedvalue bigint, promoplaceid21 double,
    dataareaid22 string, recversion23 bigint, recid24 bigint, item_name string, item_id bigint,
    brmonitoringactionid string, promoperiodid25 string, itembuyergroupid26 string, salechanelid27 string,
    previous_price decimal(18,2), promo_cost decimal(18,2), itemrequestid double, pricelistid28 string,
    last_cost decimal(18,2), projid29 string, dataareaid30 string, recversion31 bigint, recid32 bigint,
    setaccount33 double, journalid34 string, placement string, valuetype36 bigint, value37 bigint,
    linenum bigint, journaltype38 bigint, relationtype39 bigint, relation_id bigint, relationname string,
    promoperiodid40 string, projid41 string, dataareaid42 string, recversion43 bigint, recid44 bigint
"""


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that a job requires."""


def require_columns(
    available: Collection[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing them along with the source."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")
