"""Declared schemas of the two XML feeds, mapping XML attributes to typed columns.

Both feeds contain `purchase` elements whose children are positions or discounts. To read an attribute newly
added by the tills, pass `RECEIPTS.extended(Attribute("lot_mark", "lotMark"))` to a reader. To capture all
undeclared attributes without naming them, pass `RECEIPTS.adapted(keep_extras=True)`.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Flag, auto
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfold.functions import ColumnOrName, as_column
from tillfold.functions.dates import ISO_DATE_FORMAT, parse_day
from tillfold.functions.numbers import parse_id, parse_money, parse_quantity
from tillfold.functions.xml import EXTRA_ATTRIBUTES_KEY, parse_xml_records

PURCHASE_TAG = "purchase"


class AttributeSource(Flag):
    """The element an attribute is read from. With `EITHER`, the child takes precedence over its purchase."""

    PURCHASE = auto()
    CHILD = auto()
    EITHER = PURCHASE | CHILD


@dataclass(frozen=True)
class Attribute:
    """Mapping of the XML attribute `name` to `column`, converted by `parse`. Values stay strings by default."""

    column: str
    name: str
    parse: Callable[[Column], Column] = as_column
    carrier: AttributeSource = AttributeSource.CHILD


@dataclass(frozen=True)
class FeedLayout:
    """A feed's schema: the path to each purchase's child elements and the attributes to read from both levels.

    With `keep_extras`, a child's undeclared attributes, except those in `ignored`, are collected in `extras_column`.
    """

    child_path: str
    attributes: tuple[Attribute, ...]
    extras_column: str
    ignored: tuple[str, ...] = ()
    keep_extras: bool = False

    def extended(self, *attributes: Attribute) -> "FeedLayout":
        """Return a copy of this layout with additional attributes."""
        return replace(self, attributes=(*self.attributes, *attributes))

    def adapted(
        self, day_format: str = ISO_DATE_FORMAT, keep_extras: bool = False
    ) -> "FeedLayout":
        """Return a copy of this layout that handles schema drift: a different date format or undeclared attributes."""
        parse = partial(parse_day, day_format=day_format)
        attributes = [
            replace(attr, parse=parse) if attr.column == "oper_day" else attr
            for attr in self.attributes
        ]
        return replace(self, attributes=tuple(attributes), keep_extras=keep_extras)

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns produced for a child element."""
        return [attribute.column for attribute in self.attributes] + [
            self.extras_column
        ] * self.keep_extras

    def _carried_by(self, source: AttributeSource) -> list[Attribute]:
        return [
            attribute for attribute in self.attributes if source in attribute.carrier
        ]

    def read(self, xml: ColumnOrName) -> Column:
        """Parse XML into the declared attributes of its purchases, or a parse error; see `parse_xml_records`."""
        purchase_attrs = [
            attribute.name for attribute in self._carried_by(AttributeSource.PURCHASE)
        ]
        child_attrs = [
            attribute.name for attribute in self._carried_by(AttributeSource.CHILD)
        ]
        excluded_extras = self.ignored if self.keep_extras else None
        return parse_xml_records(
            xml,
            PURCHASE_TAG,
            purchase_attrs,
            self.child_path,
            child_attrs,
            excluded_extras,
        )

    def typed(self, purchase: Column, child: Column | None = None) -> list[Column]:
        """Return the typed columns for one child of a purchase, or for the purchase alone if no child is given."""
        columns = []
        for attribute in self.attributes:
            raw_values = [
                element.getField(attribute.name)
                for element, source in (
                    (child, AttributeSource.CHILD),
                    (purchase, AttributeSource.PURCHASE),
                )
                if element is not None and source in attribute.carrier
            ]
            if raw_values:
                columns.append(
                    attribute.parse(F.coalesce(*raw_values)).alias(attribute.column)
                )
        if self.keep_extras and child is not None:
            columns.append(
                child.getField(EXTRA_ATTRIBUTES_KEY).alias(self.extras_column)
            )
        return columns


_RECEIPT_ID_ATTRIBUTES = (
    Attribute("shop", "shop", parse_id, AttributeSource.EITHER),
    Attribute("till", "cash", parse_id, AttributeSource.EITHER),
    Attribute("shift", "shift", parse_id, AttributeSource.EITHER),
    Attribute("receipt_no", "number", parse_id, AttributeSource.EITHER),
)

RECEIPT_HEADERS = FeedLayout(
    ".//positions/position",
    (
        Attribute("oper_day", "operDay", parse_day, AttributeSource.EITHER),
        *_RECEIPT_ID_ATTRIBUTES,
        Attribute("fiscal_doc", "fiscalDocNum", carrier=AttributeSource.EITHER),
        Attribute("receipt_amount", "amount", parse_money, AttributeSource.PURCHASE),
        Attribute(
            "receipt_discount", "discountAmount", parse_money, AttributeSource.EITHER
        ),
    ),
    extras_column="line_extras",
)

RECEIPTS = RECEIPT_HEADERS.extended(
    Attribute("line_no", "order", parse_id, AttributeSource.EITHER),
    Attribute("goods_code", "goodsCode", parse_id),
    Attribute("line_qty", "count", parse_quantity),
    Attribute("unit_price", "cost", parse_money),
    Attribute("line_discount", "discountValue", parse_money),
    Attribute("net_unit_price", "costWithDiscount", parse_money),
    Attribute("line_amount", "amount", parse_money),
    Attribute("vat_rate", "nds", parse_money),
    Attribute("vat_amount", "ndsSum", parse_money),
    Attribute("depart_number", "departNumber"),
    Attribute("bar_code", "barCode"),
    Attribute("insert_type", "insertType"),
    Attribute("date_commit", "dateCommit"),
)

DISCOUNTS = FeedLayout(
    ".//discount",
    (
        Attribute("oper_day", "saletime", parse_day, AttributeSource.EITHER),
        *_RECEIPT_ID_ATTRIBUTES,
        Attribute("line_no", "positionId", parse_id),
        Attribute("goods_code", "goodCode", parse_id),
        Attribute("promo_code", "AdvertActExternalCode"),
        Attribute("promo_qty", "quantity", parse_quantity),
        Attribute("card_number", "card-number"),
        Attribute("advert_act_guid", "AdvertActGUID"),
        Attribute("advert_type", "advertType"),
        Attribute("advert_act_discount_type", "AdvertActDiscountType"),
        Attribute("is_discount_purchase", "isDiscountPurchase"),
    ),
    extras_column="discount_extras",
    ignored=("amount",),
)
