"""Recover readable data from malformed purchases.

Each purchase is rebuilt from its complete attributes only and then parsed as usual. Nothing is inferred:
a truncated value, such as `124.90` cut to `12`, stays null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.domain import MONEY_TOTAL
from tillfold.functions.numbers import coalesce_zero, parse_money
from tillfold.sinks.scratch import materialize
from tillfold.sources.feeds import (
    COMMENT_OR_CDATA_PATTERN,
    NAMESPACE_PREFIX_PATTERN,
    FeedReading,
)
from tillfold.sources.layouts import RECEIPTS, FeedLayout

# Patterns for the body of a start tag. A value is valid only if its closing quote is followed by a separator.
_QUOTED_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+')(?=[\s/>]|\z)"""
_TAG_BODY_PATTERN = rf"(?:[^<>=]++|=\s*+{_QUOTED_VALUE_PATTERN}|=)*+"
_ATTRIBUTE_PATTERN = rf"(?<=\s)[A-Za-z_][\w.-]*+\s*+=\s*+{_QUOTED_VALUE_PATTERN}"
_POSITIONS_BLOCK_PATTERN = (
    r"(?s)<positions(?:\s[^<>]*)?(?<!/)>.*?(?:</positions\s*>|\z)"
)
_BARE_AMPERSAND_PATTERN = r"&(?!(?:amp|lt|gt|quot|apos|#\d+|#x\p{XDigit}+);)"
# Control characters that are illegal in XML, either as literals or as character references.
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]|(?i)&#(?:0*(?:[0-8]|1[124-9]|2\d|3[01])|x0*(?:[0-8bcef]|1\p{XDigit}));"


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_valid_attributes(tag: Column) -> Column:
    """Return the tag's complete attributes, XML-escaped and deduplicated by name, keeping the first."""
    attributes = _extract_matches(tag, _ATTRIBUTE_PATTERN)
    names = F.transform(
        attributes, lambda attribute: F.regexp_substr(attribute, F.lit(r"^[\w.-]+"))
    )
    unique_attributes = F.filter(
        attributes, lambda _, i: F.array_position(names, names[i]) == i + 1
    )
    text = F.regexp_replace(
        F.array_join(unique_attributes, " "), _BARE_AMPERSAND_PATTERN, "&amp;"
    )
    return F.regexp_replace(text, "<", "&lt;")


def _rebuild_purchase_xml(fragment: Column) -> Column:
    """Build a well-formed purchase from the fragment's header and the positions inside its `positions` element."""
    text = F.regexp_replace(
        fragment, f"{COMMENT_OR_CDATA_PATTERN}|{_INVALID_XML_CHAR_PATTERN}", ""
    )
    text = F.regexp_replace(
        text, f"(</?){NAMESPACE_PREFIX_PATTERN}(?=purchase|position)", "$1"
    )
    header = F.regexp_substr(text, F.lit(f"^<purchase{_TAG_BODY_PATTERN}"))
    tags = _extract_matches(
        F.array_join(_extract_matches(text, _POSITIONS_BLOCK_PATTERN), ""),
        rf"<position(?=\s){_TAG_BODY_PATTERN}",
    )
    position_attributes = F.array_remove(
        F.transform(tags, _extract_valid_attributes), ""
    )
    positions = F.transform(
        position_attributes,
        lambda attributes: F.format_string("<position %s/>", attributes),
    )
    return F.format_string(
        "<purchase %s><positions>%s</positions></purchase>",
        _extract_valid_attributes(header),
        F.array_join(positions, ""),
    )


def salvage_receipts(
    rejected_df: DataFrame, layout: FeedLayout = RECEIPTS
) -> DataFrame:
    """Recover the readable lines of quarantined purchases. A purchase with none yields one header-only row.

    `position_no` numbers a purchase's lines from 1 and is 0 on a header-only row. `salvaged_lines` is the line count.
    `missing_amount` is the header total minus the sum of the recovered lines. If it is 0, the receipt is fully
    recovered and can be loaded without asking the shop to resend it.
    """
    rebuilt_df = materialize(
        rejected_df.withColumn("fragment", _rebuild_purchase_xml(F.col("fragment"))),
        "rebuilt",
    )
    purchases_df = rebuilt_df.withColumn("xml", layout.read("fragment")).withColumn(
        "purchase", F.get("xml.records", 0)
    )
    children = F.col("purchase.children")
    lines_total = F.aggregate(
        children,
        F.lit(0).cast(MONEY_TOTAL),
        lambda acc, child: (acc + coalesce_zero(parse_money(child["amount"]))).cast(
            MONEY_TOTAL
        ),
    )
    reconciled_df = purchases_df.withColumns(
        {
            "salvaged_lines": coalesce_zero(F.array_size(children)),
            "missing_amount": (parse_money("purchase.own.amount") - lines_total).cast(
                MONEY_TOTAL
            ),
        }
    )
    return reconciled_df.select(
        "*", F.posexplode_outer(children).alias("place", "child")
    ).select(
        "file_id",
        "purchase_no",
        *[name for name in rejected_df.columns if name == "received_at"],
        coalesce_zero(F.col("place") + 1).alias("position_no"),
        *layout.typed(F.col("purchase.own"), F.col("child")),
        "salvaged_lines",
        "missing_amount",
        F.col("reason").alias("damage"),
    )


def with_recovered_lines(feed: FeedReading, layout: FeedLayout = RECEIPTS) -> DataFrame:
    """Union a feed's accepted lines with those salvaged from its malformed purchases, flagged as `recovered`."""
    rejected_df = feed.outcomes.filter(F.col("reason").isNotNull())
    salvaged_df = salvage_receipts(
        rejected_df.select("received_at", *feed.rejected.columns), layout
    )
    salvaged_df = salvaged_df.filter(F.col("position_no") > 0).select(
        *feed.accepted.columns
    )
    return feed.accepted.withColumn("recovered", F.lit(False)).union(
        salvaged_df.withColumn("recovered", F.lit(True))
    )
