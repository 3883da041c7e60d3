"""Detail tables: metric lines formatted for display, without technical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import format_display_date
from tillfold.report.enrichment import OPTIONAL_DISCOUNT_COLUMNS, OPTIONAL_LINE_COLUMNS

_LINE_VALUE_COLUMNS = (
    "line_qty",
    "unit_price",
    "line_discount",
    "net_unit_price",
    "line_amount",
)
_TOTAL_COLUMNS = (
    "item_sales",
    "item_receipts",
    "item_qty",
    "promo_sales",
    "promo_receipts",
    "shop_sales",
    "shop_receipts",
)
_RATIO_COLUMNS = (
    "discount_share",
    "promo_share_of_shop",
    "item_share_of_promo",
    "avg_promo_price",
)

DETAIL_BY_NAME = (
    "oper_day",
    "shop",
    "promo_name",
    "mechanic",
    "fiscal_doc",
    "receipt_amount",
    "goods_code",
    "product_name",
    *_LINE_VALUE_COLUMNS,
    *_TOTAL_COLUMNS,
    *_RATIO_COLUMNS,
)
DETAIL_BY_CODE = (
    "oper_day",
    "shop",
    "till",
    "receipt_amount",
    "receipt_discount",
    "goods_code",
    *_LINE_VALUE_COLUMNS,
    "promo_code",
    *_TOTAL_COLUMNS,
    *_RATIO_COLUMNS,
)

# Default labels for names that are null after the dictionary lookup.
MISSING_LABELS = {
    "promo_name": "no promotion",
    "mechanic": "mechanic not given",
    "product_name": "product without promotion",
}


def fill_missing_labels(
    df: DataFrame, labels: Mapping[str, str] = MISSING_LABELS
) -> DataFrame:
    """Fill nulls with each column's default from `labels`, skipping columns that are not in `df`."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(label))
            for name, label in labels.items()
            if name in df.columns
        }
    )


def build_detail_report(
    metrics: DataFrame,
    columns: Sequence[str] = DETAIL_BY_NAME,
    labels: Mapping[str, str] = MISSING_LABELS,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select `columns` from the metric lines, format dates, fill nulls from `labels` and rename using `headings`.

    Extra attribute columns and the `recovered` flag are appended if present.
    """
    optional_cols = [
        name
        for name in (*OPTIONAL_LINE_COLUMNS, *OPTIONAL_DISCOUNT_COLUMNS)
        if name in metrics.columns
    ]
    formatted_df = fill_missing_labels(metrics, labels).withColumn(
        "oper_day", format_display_date("oper_day")
    )
    return formatted_df.select(*columns, *optional_cols).withColumnsRenamed(
        dict(headings or {})
    )
