"""Streaming discount totals and receipt counts per promotion name, shop and day.

Lateness is unbounded and receipt counts are exact, so no watermark could ever evict aggregation state.
Instead, each batch writes per-receipt sums partitioned by day and records the group keys it affects. Those groups
are recomputed from the sums when the table is read or merged, so other batches never read earlier batches' data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillfold.domain import DICTIONARY_KEY
from tillfold.functions.dates import extract_date
from tillfold.functions.numbers import count_distinct_keys, sum_money, sum_quantity
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe, join_salted
from tillfold.report.enrichment import filter_excluded_promotions, filter_promoted_rows
from tillfold.sinks.stored import SHOP_BUCKETS, StoredTable, collect_distinct_days
from tillfold.streaming.merging import MERGE_INTERVAL_BATCHES, MergeOnReadTable
from tillfold.streaming.writers import (
    AVAILABLE_NOW,
    BatchTable,
    Trigger,
    computed_once,
    start_foreach_batch,
)

_GROUP_KEY = ("sale_day", "shop", "promo_name")
_RECEIPT_ID_COLUMNS = ("till", "shift", "receipt_no")
_GROUP_KEY_SCHEMA = "sale_day date, shop bigint, promo_name string"
_TOTALS_SCHEMA = f"{_GROUP_KEY_SCHEMA}, discount decimal(28,2), qty decimal(28,3)"


def start_promo_day_discounts(
    discounts: DataFrame,
    dictionary: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    merge_every: int = MERGE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Upsert the totals for each promotion, shop and day that a batch affects. `dictionary` is a static DataFrame."""
    dated_df = discounts.filter(all_not_null("sale_time", "shop")).withColumn(
        "sale_day", extract_date("sale_time")
    )

    @computed_once
    def write_batch(named_discounts: DataFrame, batch_id: int) -> None:
        spark = named_discounts.sparkSession
        _receipts_table(spark, folder).add(
            named_discounts.groupBy(*_GROUP_KEY, *_RECEIPT_ID_COLUMNS).agg(
                *_sum_columns("discount", "qty")
            ),
            batch_id,
        )
        _totals(spark, folder).add(
            named_discounts.select(*_GROUP_KEY).distinct(), batch_id, merge_every
        )

    return start_foreach_batch(
        dated_df,
        folder,
        lambda batch_df, batch_id: write_batch(
            aggregate_named_discounts(batch_df, dictionary), batch_id
        ),
        trigger,
    )


def aggregate_named_discounts(dated_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Sum `discount` and `qty` per receipt, goods code and promo code, with one row per matching promotion name.

    Rows are pre-aggregated before the join, which is salted by receipt to spread hot dictionary keys across tasks.
    """
    receipt_key = ("sale_day", "shop", *_RECEIPT_ID_COLUMNS)
    aggregated_df = dated_df.groupBy(*receipt_key, *DICTIONARY_KEY).agg(
        *_sum_columns("discount_amount", "promo_qty")
    )
    promo_names_df = filter_promoted_rows(
        filter_excluded_promotions(dictionary)
    ).select(*DICTIONARY_KEY, "promo_name")
    return join_salted(aggregated_df, promo_names_df, DICTIONARY_KEY, receipt_key)


def _sum_columns(discount_col: str, qty_col: str) -> list[Column]:
    return [
        sum_money(discount_col).alias("discount"),
        sum_quantity(qty_col).alias("qty"),
    ]


def read_promo_day_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current totals per promotion, shop and day."""
    return _totals(spark, folder).read()


def _receipts_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{folder}/receipts",
        f"{_TOTALS_SCHEMA}, till bigint, shift bigint, receipt_no bigint",
        "sale_day",
    )


def _totals(spark: SparkSession, folder: str) -> MergeOnReadTable:
    def upsert_totals(stored_df: DataFrame, changed_keys_df: DataFrame) -> DataFrame:
        changed_keys_df = changed_keys_df.select(*_GROUP_KEY)
        affected_receipts_df = join_null_safe(
            _receipts_table(spark, folder).read(
                collect_distinct_days(changed_keys_df, "sale_day")
            ),
            changed_keys_df,
            _GROUP_KEY,
            "left_semi",
        )
        totals_df = affected_receipts_df.groupBy(*_GROUP_KEY).agg(
            *_sum_columns("discount", "qty"),
            count_distinct_keys(*_RECEIPT_ID_COLUMNS).alias("receipts"),
        )
        return join_null_safe(
            stored_df, changed_keys_df, _GROUP_KEY, "left_anti"
        ).union(totals_df)

    base_table = StoredTable(
        spark,
        f"{folder}/totals",
        f"{_TOTALS_SCHEMA}, receipts bigint",
        "sale_day",
        SHOP_BUCKETS,
    )
    return MergeOnReadTable(base_table, _GROUP_KEY_SCHEMA, upsert_totals)
