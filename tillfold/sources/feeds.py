"""Parse delivered XML files into typed receipt lines, receipt headers and discounts.

Every reader takes a DataFrame of files (`schemas.FEED_FILES`) or `LargeFiles`. Unparseable values become null and
never fail a job. Malformed XML is rejected per purchase for receipt lines, and per file otherwise.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.operators.partitioning import (
    repartition_evenly,
    has_few_files,
    limit_arrow_batch_size,
    spread,
)
from tillfold.sinks.outputs import WriteMetrics
from tillfold.sinks.scratch import materialize
from tillfold.sources.large_files import LargeFiles
from tillfold.sources.layouts import DISCOUNTS, RECEIPT_HEADERS, RECEIPTS, FeedLayout

Feed = DataFrame | LargeFiles

_DELIVERY_COLUMNS = ("file_id", "file_name", "received_at")
LARGE_FILE_BYTES = 8 * 2**20

# Comments and CDATA sections. Tags inside them are ignored.
COMMENT_OR_CDATA_PATTERN = r"(?s:<!--.*?-->|<!\[CDATA\[.*?\]\]>)"
# Optional namespace prefix of an element name.
NAMESPACE_PREFIX_PATTERN = r"(?:[\w.-]++:)?+"

# A purchase is either self-closing or extends to its end tag, the next purchase or the end of the file. Possessive
# quantifiers keep the regex from backtracking or recursing, however long the purchase is.
_START_TAG_PATTERN = rf"{NAMESPACE_PREFIX_PATTERN}purchase[ \t\r\n/>]"
_END_TAG_PATTERN = rf"/{NAMESPACE_PREFIX_PATTERN}purchase[ \t\r\n]*>"
_SELF_CLOSING_PATTERN = rf"""(?:[^<>"'/]++|"(?:[^<"]++|<(?!{_START_TAG_PATTERN}))*+"|'(?:[^<']++|<(?!{_START_TAG_PATTERN}))*+')*+/>"""
_ELEMENT_CONTENT_PATTERN = rf"(?:[^<]+|{COMMENT_OR_CDATA_PATTERN}|<(?!{_START_TAG_PATTERN}|{_END_TAG_PATTERN}))*+(?:<{_END_TAG_PATTERN})?"
_PURCHASE_PATTERN = rf"{COMMENT_OR_CDATA_PATTERN}|(<(?={_START_TAG_PATTERN})(?:{_SELF_CLOSING_PATTERN}|{_ELEMENT_CONTENT_PATTERN}))"


@dataclass(frozen=True)
class FeedReading:
    """The result of parsing a feed: `accepted` rows, and `rejected` XML with a rejection reason.

    `accepted_rows` holds the accepted row count and is only set on the result of `parsed_once`.
    """

    outcomes: DataFrame
    accepted_columns: tuple[str, ...]
    rejected_columns: tuple[str, ...]
    accepted_rows: int | None = None

    @property
    def accepted(self) -> DataFrame:
        """The typed rows, each with the ID and arrival time of its source file."""
        return self.outcomes.filter("is_accepted").select(
            "file_id", "received_at", *self.accepted_columns
        )

    @property
    def rejected(self) -> DataFrame:
        """The malformed purchases or files, each with its rejection reason."""
        return self.outcomes.filter(F.col("reason").isNotNull()).select(
            *self.rejected_columns, "reason"
        )

    @property
    def purchases(self) -> DataFrame:
        """One row per purchase, including empty ones, with a `damaged` flag and the count of accepted `rows`."""
        by_purchase = self.outcomes.filter(F.col("purchase_no").isNotNull()).groupBy(
            "file_id", "purchase_no"
        )
        return by_purchase.agg(
            (F.count("reason") > 0).alias("damaged"),
            F.count_if("is_accepted").alias("rows"),
        )

    def numbered(self) -> "FeedReading":
        """Return a copy whose accepted rows include `purchase_no`, the purchase's ordinal within its file."""
        return replace(self, accepted_columns=("purchase_no", *self.accepted_columns))

    def parsed_once(self) -> "FeedReading":
        """Return a materialized copy, so that using both `accepted` and `rejected` does not parse the XML twice."""
        metrics = WriteMetrics(accepted=F.count_if("is_accepted"))
        return replace(
            self,
            outcomes=materialize(metrics.on(self.outcomes), "feed"),
            accepted_rows=metrics["accepted"],
        )


def split_purchases(files: DataFrame) -> DataFrame:
    """Split files into one row per purchase, with its 1-based ordinal (`purchase_no`) and raw XML (`fragment`).

    Splitting relies only on purchase start and end tags, so a malformed purchase cannot corrupt the next one.
    """
    fragments = F.array_remove(
        F.regexp_extract_all("xml_text", F.lit(_PURCHASE_PATTERN), 1), ""
    )
    # The outer explode keeps the optimizer from evaluating the regex again just to test for an empty array.
    exploded = files.select(
        *_DELIVERY_COLUMNS, F.posexplode_outer(fragments).alias("place", "text")
    )
    return exploded.filter(F.col("text").isNotNull()).select(
        *_DELIVERY_COLUMNS,
        (F.col("place") + 1).cast("long").alias("purchase_no"),
        F.rtrim("text", F.lit(" \t\r\n")).alias("fragment"),
    )


def read_receipt_lines(files: Feed, layout: FeedLayout = RECEIPTS) -> FeedReading:
    """Read one row per line item, with its purchase's header fields. Malformed purchases are rejected individually."""
    purchases = _split_and_repartition_purchases(files).withColumn(
        "xml", layout.read("fragment")
    )
    purchase = F.get("xml.records", 0)
    line_items = purchases.select(
        *_DELIVERY_COLUMNS,
        "purchase_no",
        F.when(F.col("xml.error").isNotNull(), F.col("fragment")).alias("fragment"),
        F.col("xml.error").alias("reason"),
        purchase["own"].alias("own"),
        F.explode_outer(purchase["children"]).alias("child"),
    )
    rejected_columns = ("file_id", "purchase_no", "file_name", "fragment")
    return FeedReading(
        _flatten(line_items, layout), tuple(layout.columns), rejected_columns
    )


def read_receipt_headers(
    files: Feed, layout: FeedLayout = RECEIPT_HEADERS
) -> FeedReading:
    """Read one row per purchase, including empty ones, with its line item count. Malformed files are rejected."""
    headers = _parse_whole_files(files, layout)
    typed_cols = [
        *layout.typed(F.col("own")),
        F.array_size("children").cast("long").alias("positions"),
    ]
    is_accepted = F.col("own").isNotNull().alias("is_accepted")
    outcomes = headers.select(
        *typed_cols, *_DELIVERY_COLUMNS, "purchase_no", "reason", is_accepted
    )
    return FeedReading(
        outcomes, tuple(outcomes.columns[: len(typed_cols)]), _DELIVERY_COLUMNS
    )


def read_strictly(files: Feed, layout: FeedLayout) -> FeedReading:
    """Read one row per child element, with its purchase's header fields. Malformed files are rejected entirely."""
    children = _parse_whole_files(files, layout).select(
        *_DELIVERY_COLUMNS,
        "purchase_no",
        "reason",
        "own",
        F.explode_outer("children").alias("child"),
    )
    return FeedReading(
        _flatten(children, layout), tuple(layout.columns), _DELIVERY_COLUMNS
    )


def read_discounts(files: Feed, layout: FeedLayout = DISCOUNTS) -> FeedReading:
    """Read one row per discount, keyed like a receipt line. Malformed files are rejected entirely."""
    return read_strictly(files, layout)


def _split_and_repartition_purchases(files: Feed) -> DataFrame:
    """Split files into purchases, reading each file's content only once.

    Purchases are repartitioned across all cores when there are few files. So are those from large files, if a
    `size_bytes` column identifies them without reading the content. The rest are parsed by the task that reads them.
    """
    limit_arrow_batch_size(files.sparkSession)
    if isinstance(files, LargeFiles):
        fragment = F.rtrim(
            F.regexp_extract("text", _PURCHASE_PATTERN, 1), F.lit(" \t\r\n")
        )
        return files.purchase_texts().select(
            *_DELIVERY_COLUMNS, "purchase_no", fragment.alias("fragment")
        )
    if files.isStreaming or has_few_files(files):
        return repartition_evenly(split_purchases(files))
    if "size_bytes" not in files.columns:
        return split_purchases(files)
    is_large = F.col("size_bytes") > LARGE_FILE_BYTES
    return split_purchases(files.filter(~is_large)).union(
        repartition_evenly(split_purchases(files.filter(is_large)))
    )


def _parse_whole_files(files: Feed, layout: FeedLayout) -> DataFrame:
    """Parse files into one row per purchase, with `own` and `children`.

    A file with a rejection `reason` or no purchases yields a single row in which both are null.
    """
    limit_arrow_batch_size(files.sparkSession)
    if isinstance(files, LargeFiles):
        return files.checked_purchases(layout)
    documents = spread(files).withColumn("xml", layout.read("xml_text"))
    records = documents.select(
        *_DELIVERY_COLUMNS,
        "xml.error",
        F.posexplode_outer("xml.records").alias("place", "record"),
    )
    return records.selectExpr(
        *_DELIVERY_COLUMNS, "error AS reason", "place + 1L AS purchase_no", "record.*"
    )


def _flatten(children: DataFrame, layout: FeedLayout) -> DataFrame:
    """Flatten `own` and `child` into typed columns. Rejected rows and purchases without children are not accepted."""
    is_accepted = F.col("child").isNotNull().alias("is_accepted")
    return children.select(
        "*", is_accepted, *layout.typed(F.col("own"), F.col("child"))
    ).drop("own", "child")
