"""Incrementally refresh stored item totals from new and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import SHOP_DAY_KEY
from tillfold.functions.dates import is_on_days
from tillfold.functions.predicates import all_not_null
from tillfold.report.enrichment import align_discounts, enrich
from tillfold.report.rules import BY_NAME, ReportRules
from tillfold.report.totals import item_day_totals
from tillfold.sinks.scratch import materialize
from tillfold.sinks.stored import SHOP_BUCKETS, StoredTable, collect_distinct_days

_TOTALS_SCHEMA = """
    oper_day date, shop bigint, goods_code bigint, item_sales decimal(28,2), item_receipts bigint,
    item_discount decimal(28,2), item_qty decimal(28,3), refreshed boolean
"""
_RUNS_SCHEMA = "lines_through timestamp_ntz, discounts_through timestamp_ntz"
_WATERMARK_COLUMNS = ("lines_through", "discounts_through")


def refresh_item_totals(
    lines: DataFrame,
    discounts: DataFrame,
    dictionary: DataFrame,
    folder: str,
    rules: ReportRules = BY_NAME,
) -> DataFrame:
    """Recompute the shop-days affected by rows loaded since the last run and return the stored totals.

    Each affected shop-day is recomputed in full, because distinct counts are not additive and a late rounding
    discount can exclude a line. Each feed has its own load time watermark, as one may lag behind the other.
    Watermarks are written last, so an interrupted run can safely be retried. `refreshed` flags rows written
    after the first run.
    """
    spark = lines.sparkSession
    totals = StoredTable(
        spark, f"{folder}/item_day_totals", _TOTALS_SCHEMA, "oper_day", SHOP_BUCKETS
    )
    runs = StoredTable(spark, f"{folder}/runs", _RUNS_SCHEMA)
    prior_run_count, *watermarks = (
        runs.read()
        .agg(
            F.count("*"),
            *[F.max(column).cast("string") for column in _WATERMARK_COLUMNS],
        )
        .first()
    )
    discounts = align_discounts(discounts)

    new_lines, new_discounts = map(
        _get_shop_days_loaded_since, (lines, discounts), watermarks, _WATERMARK_COLUMNS
    )
    watermark_aggs = [F.max(column).alias(column) for column in _WATERMARK_COLUMNS]
    new_loads = new_lines.unionByName(new_discounts, allowMissingColumns=True).groupBy(
        *SHOP_DAY_KEY
    )
    new_loads = materialize(new_loads.agg(*watermark_aggs), "arrivals")
    affected_keys = new_loads.select(*SHOP_DAY_KEY).filter(all_not_null(*SHOP_DAY_KEY))
    day_filter = is_on_days(
        "oper_day", collect_distinct_days(affected_keys, "oper_day")
    )

    def filter_affected(rows: DataFrame) -> DataFrame:
        return rows.filter(day_filter).join(
            affected_keys, list(SHOP_DAY_KEY), "left_semi"
        )

    recomputed_df = item_day_totals(
        enrich(filter_affected(lines), filter_affected(discounts), dictionary, rules),
        rules,
    )
    recomputed_df = recomputed_df.withColumn("refreshed", F.lit(prior_run_count > 0))
    if prior_run_count:
        totals.replace_groups(affected_keys, recomputed_df)
    else:
        totals.overwrite(recomputed_df)
    runs.append(new_loads.agg(*watermark_aggs))
    return totals.read()


def _get_shop_days_loaded_since(
    rows: DataFrame, mark: str | None, name: str
) -> DataFrame:
    """Return the shop-day of each row loaded after the watermark `mark`, with its load time aliased as `name`."""
    new_df = (
        rows.filter(F.col("loaded_at") > F.lit(mark).cast("timestamp_ntz"))
        if mark
        else rows
    )
    return new_df.select(*SHOP_DAY_KEY, F.col("loaded_at").alias(name))
