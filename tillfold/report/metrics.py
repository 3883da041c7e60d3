"""Metric lines: enriched lines with daily item, promotion and shop totals and four derived ratios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from tillfold.domain import LINE_KEY, MONEY_TOTAL, QUANTITY_TOTAL, SHOP_DAY_KEY
from tillfold.functions.numbers import key_hash, coalesce_zero, ratio_or_zero
from tillfold.functions.predicates import all_not_null, ascending
from tillfold.operators.joins import join_null_safe
from tillfold.report.placement import PLACE, SPREAD, placed, same_line
from tillfold.report.rules import BY_NAME, ReportRules
from tillfold.report.totals import receipt_count_key, shop_day_totals

MAX_BROADCAST_SHOP_DAYS = 1_000_000

GROUP_TOTALS = (
    "item_discount",
    "item_sales",
    "item_receipts",
    "item_qty",
    "promo_sales",
    "promo_receipts",
)


def discount_share() -> Column:
    """Return the item's discount as a fraction of its sales."""
    return ratio_or_zero("item_discount", "item_sales")


def promo_share_of_shop() -> Column:
    """Return the promotion's sales as a fraction of the shop's sales."""
    return ratio_or_zero("promo_sales", "shop_sales")


def item_share_of_promo() -> Column:
    """Return the item's total sales, promoted or not, divided by the promotion's sales. The ratio can exceed 1."""
    return ratio_or_zero("item_sales", "promo_sales")


def avg_promo_price() -> Column:
    """Return the item's sales divided by its total quantity (`item_qty`)."""
    return ratio_or_zero("item_sales", "item_qty")


def estimate_shop_days() -> Column:
    """Return an aggregate expression for the approximate number of distinct shop-days."""
    return F.approx_count_distinct(key_hash(*SHOP_DAY_KEY))


def attach_totals(
    enriched: DataFrame,
    rules: ReportRules = BY_NAME,
    shop_day_count: int | None = None,
    line_count: int = 0,
) -> DataFrame:
    """Add daily item, promotion and shop totals to every row. A total is null if any of its keys is null.

    The rows are range-partitioned by shop and day in a single shuffle, so the output is clustered by shop. Item and
    promotion totals are computed within those partitions, so each shop-day is processed by one task. Rows that
    already have the `with_group_totals` columns skip that step. Shop totals are broadcast unless `shop_day_count`
    exceeds `MAX_BROADCAST_SHOP_DAYS`; if omitted, the count is estimated with a scan. Pass `line_count`, if known,
    to keep the partitions small; see `placed`.
    """
    shop_totals = shop_day_totals(enriched, rules)
    if shop_day_count is None:
        shop_day_count = enriched.agg(estimate_shop_days()).first()[0]
    if shop_day_count <= MAX_BROADCAST_SHOP_DAYS:
        df = (
            enriched
            if has_group_totals(enriched)
            else with_group_totals(placed(enriched, line_count), rules)
        )
        df = join_null_safe(df, F.broadcast(shop_totals), SHOP_DAY_KEY, "left")
    else:
        df = placed(
            join_null_safe(enriched, shop_totals, SHOP_DAY_KEY, "left"), line_count
        )
        df = df if has_group_totals(df) else with_group_totals(df, rules)
    return df.select(
        *enriched.drop(*GROUP_TOTALS).columns,
        *GROUP_TOTALS,
        "shop_sales",
        "shop_receipts",
    )


def has_group_totals(df: DataFrame) -> bool:
    """Return whether `df` already has the item and promotion total columns."""
    return set(GROUP_TOTALS) <= set(df.columns)


def with_group_totals(df: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Add the columns of `item_day_totals` and `promo_day_totals` to enriched rows partitioned by `placed`."""
    columns = df.drop(SPREAD).columns
    include_in_item = include_in_promo = F.lit(True)
    if rules.count_lines_once:
        promo = F.col(rules.promo_col)
        tiebreak_cols = [
            column for column in columns if column not in (*LINE_KEY, rules.promo_col)
        ]
        line_window = same_line().orderBy(*ascending(promo, *tiebreak_cols))
        is_first = F.row_number().over(line_window) == 1
        df = df.withColumns(
            {
                "_for_item": is_first,
                "_for_promo": is_first
                | ~promo.eqNullSafe(F.lag(promo).over(line_window)),
            }
        )
        include_in_item = F.col("_for_item")
        include_in_promo = F.col("_for_promo")
    sales_sums = {"sales": ("line_amount", MONEY_TOTAL)}
    item_sums = sales_sums | {
        "discount": ("line_discount", MONEY_TOTAL),
        "qty": (rules.qty_col, QUANTITY_TOTAL),
    }
    df = _add_totals_by_key(
        df, "promo", rules.promo_col, sales_sums, include_in_promo, rules
    )
    return _add_totals_by_key(
        df, "item", "goods_code", item_sums, include_in_item, rules
    ).select(*columns, *GROUP_TOTALS)


def _add_totals_by_key(
    df: DataFrame,
    prefix: str,
    key: str,
    sums: dict[str, tuple[str, DecimalType]],
    include_row: Column,
    rules: ReportRules,
) -> DataFrame:
    """Add `<prefix>_receipts` and each `<prefix>_<sum>` per shop-day and `key`, over rows matching `include_row`."""
    window = Window.partitionBy(*PLACE, key)
    has_valid_keys = all_not_null(*SHOP_DAY_KEY, key)
    df = df.withColumn(
        "_receipt", F.when(include_row & has_valid_keys, receipt_count_key(rules))
    )
    df = df.withColumn(
        "_rank", F.dense_rank().over(window.orderBy(F.asc_nulls_last("_receipt")))
    )
    totals = {
        "receipts": coalesce_zero(
            F.max(F.when(F.isnotnull("_receipt"), F.col("_rank"))).over(window)
        ).cast("long")
    }
    for name, (column, total_type) in sums.items():
        totals[name] = coalesce_zero(
            F.sum(F.when(include_row, F.col(column))).over(window)
        ).cast(total_type)
    return df.withColumns(
        {
            f"{prefix}_{name}": F.when(has_valid_keys, total)
            for name, total in totals.items()
        }
    )


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in all numeric columns, including identifiers. String and date columns are unchanged."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns({name: coalesce_zero(name) for name in numeric_cols})


def metric_lines(
    enriched: DataFrame,
    rules: ReportRules = BY_NAME,
    shop_day_count: int | None = None,
    line_count: int = 0,
) -> DataFrame:
    """Return one row per enriched line with its totals and ratios, which are neither rounded nor clamped.

    Each total rescans `enriched`, so pass a materialized table to avoid recomputing its joins; see `Facts`.
    """
    return fill_numeric_nulls(
        attach_totals(enriched, rules, shop_day_count, line_count)
    ).withColumns(
        {
            "discount_share": discount_share(),
            "promo_share_of_shop": promo_share_of_shop(),
            "item_share_of_promo": item_share_of_promo(),
            "avg_promo_price": avg_promo_price(),
        }
    )
