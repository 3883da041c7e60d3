"""Reference feed parsers in plain Python and minidom, used to validate the Spark readers."""

import re
from collections.abc import Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

_BOUNDARY_PATTERN = re.compile(
    r"<!--.*?-->|<!\[CDATA\[.*?]]>|(?P<start><purchase(?=[\s/>]))|(?P<end></purchase\s*>)",
    re.S,
)


def files(data_dir: str, feed: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{feed}.parquet").to_pylist()


def purchases(text: str) -> list[minidom.Element] | None:
    """Return the purchase elements, or None if the XML is malformed."""
    try:
        return minidom.parseString(text).getElementsByTagName("purchase")
    except ExpatError:
        return None


def _extract_start_tag(text: str) -> str:
    """Return the text through the next unquoted angle bracket, or through an unquoted slash and the next character."""
    quote = None
    for index, char in enumerate(text[1:], 1):
        if quote or char in "'\"":
            quote = None if char == quote else quote or char
        elif char in "<>/":
            return text[: index + 1 + (char == "/")]
    return ""


def split_fragments(text: str) -> Iterator[str]:
    matches = list(_BOUNDARY_PATTERN.finditer(text))
    starts = [match.start() for match in matches if match["start"]]
    ends = [match.end() for match in matches if match["end"]]
    for start, limit in zip(starts, [*starts[1:], len(text)]):
        tag = _extract_start_tag(text[start:limit])
        end = min((end for end in ends if start < end <= limit), default=limit)
        yield tag if tag.endswith("/>") else text[start:end].rstrip()


def _parse_number(text: str | None) -> Decimal | None:
    return Decimal(text) if re.fullmatch(r"\s*-?\d+(\.\d*)?\s*", text or "") else None


def _parse_id(text: str | None) -> int | None:
    number = _parse_number(text)
    return int(number) if number is not None and number == int(number) else None


def _parse_decimal(text: str | None, scale: int = 2) -> Decimal | None:
    number = _parse_number(text)
    if number is None or abs(number) >= 10 ** (18 - scale):
        return None
    return number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


def _parse_receipt_key(attributes: dict, day_attribute: str) -> tuple:
    try:
        day = date.fromisoformat(attributes.get(day_attribute, "")[:10])
    except ValueError:
        day = None
    return (
        day,
        *[
            _parse_id(attributes.get(name))
            for name in ("shop", "cash", "shift", "number")
        ],
    )


def positions(purchase: minidom.Element) -> list[dict]:
    elements = purchase.getElementsByTagName("position")
    return [
        dict(element.attributes.items())
        for element in elements
        if element.parentNode.tagName == "positions"
    ]


def header(purchase: minidom.Element, overrides: dict | None = None) -> tuple:
    purchase_attrs = dict(purchase.attributes.items())
    merged_attrs = purchase_attrs | (overrides or {})
    amounts = (
        _parse_decimal(purchase_attrs.get("amount")),
        _parse_decimal(merged_attrs.get("discountAmount")),
    )
    return (
        *_parse_receipt_key(merged_attrs, "operDay"),
        merged_attrs.get("fiscalDocNum"),
        *amounts,
    )


def line_rows(text: str) -> Iterator[tuple]:
    for fragment in split_fragments(text):
        for purchase in purchases(fragment) or []:
            for position in positions(purchase):
                amount_attrs = (
                    "cost",
                    "discountValue",
                    "costWithDiscount",
                    "amount",
                    "nds",
                    "ndsSum",
                )
                yield (
                    *header(purchase, position),
                    _parse_id(position.get("order", purchase.getAttribute("order"))),
                    _parse_id(position.get("goodsCode")),
                    _parse_decimal(position.get("count"), 3),
                    *[_parse_decimal(position.get(name)) for name in amount_attrs],
                    *map(
                        position.get,
                        ("departNumber", "barCode", "insertType", "dateCommit"),
                    ),
                )


def discount_rows(text: str) -> Iterator[tuple]:
    for purchase in purchases(text) or []:
        for element in purchase.getElementsByTagName("discount"):
            discount = dict(element.attributes.items())
            text_attrs = (
                "card-number",
                "AdvertActGUID",
                "advertType",
                "AdvertActDiscountType",
                "isDiscountPurchase",
            )
            yield (
                *_parse_receipt_key(
                    dict(purchase.attributes.items()) | discount, "saletime"
                ),
                *[_parse_id(discount.get(name)) for name in ("positionId", "goodCode")],
                discount.get("AdvertActExternalCode"),
                _parse_decimal(discount.get("quantity"), 3),
                *map(discount.get, text_attrs),
            )
