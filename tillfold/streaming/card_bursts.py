"""Detect loyalty cards used on several receipts in quick succession in one shop, a sign of split purchases or misuse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfold.functions.dates import to_utc_instant, extract_date
from tillfold.functions.numbers import count_distinct_keys, sum_money
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.sinks.stored import collect_distinct_days
from tillfold.streaming.deliveries import (
    MAX_DELAY_HOURS,
    TOLERANCE_HOURS,
    is_loaded_on_time,
    with_watermark,
    drop_heartbeats,
)
from tillfold.streaming.stragglers import start_with_late_row_capture
from tillfold.streaming.writers import AVAILABLE_NOW, BatchTable, Trigger

_CARD_SHOP_KEY = ("card_number", "shop")
_RECEIPT_ID_COLUMNS = ("till", "shift", "receipt_no")
_TIME_BUCKET_SECONDS = 900
_CARD_USES_SCHEMA = """
    card_number string, shop bigint, sale_time timestamp_ntz, till bigint, shift bigint, receipt_no bigint,
    sale_day date
"""
_BURSTS_SCHEMA = """
    card_number string, shop bigint, first_sale timestamp_ntz, last_sale timestamp_ntz,
    receipts bigint, discount decimal(28,2)
"""


def start_card_bursts(
    discounts: DataFrame,
    folder: str,
    gap_minutes: int = 30,
    min_receipts: int = 2,
    max_delay_hours: int = MAX_DELAY_HOURS,
    tolerance_hours: int = TOLERANCE_HOURS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that appends each closed (card, shop) session with at least `min_receipts` receipts.

    A gap of `gap_minutes` or more ends a session. Only discounts loaded on time are counted. They must arrive in
    `loaded_at` order, within `tolerance_hours`; rows that arrive after their session has closed go to `too_late`.
    A shared card's session can contain any number of receipts, so the state holds only its start, end and total
    discount. Card uses are written to a separate table, which is used to count the receipts of closed sessions.
    """
    is_eligible = all_not_null(*_CARD_SHOP_KEY) & is_loaded_on_time(
        "sale_time", max_delay_hours
    )
    # Spark merges sessions whose boundaries touch, so shorten the gap by one microsecond.
    gap = f"{gap_minutes * 60_000_000 - 1:d} microseconds"
    session_window = F.session_window("event_time", gap)
    sessions_df = (
        with_watermark(
            discounts, "sale_time", max_delay_hours + tolerance_hours, keep=is_eligible
        )
        .groupBy(*_CARD_SHOP_KEY, session_window)
        .agg(
            F.min("sale_time").alias("first_sale"),
            F.max("sale_time").alias("last_sale"),
            sum_money("discount_amount").alias("discount"),
        )
        .drop("session_window")
    )
    eligible_df = drop_heartbeats(discounts).filter(is_eligible)
    uses_df = eligible_df.select(
        *_CARD_SHOP_KEY,
        "sale_time",
        *_RECEIPT_ID_COLUMNS,
        extract_date("sale_time").alias("sale_day"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        uses_table = BatchTable(
            spark, f"{folder}/uses", _CARD_USES_SCHEMA, day_col="sale_day"
        )
        uses_table.add(
            batch_df.filter(F.col("first_sale").isNull())
            .select(*uses_df.columns)
            .distinct(),
            batch_id,
        )

        closed_sessions_df = batch_df.filter(F.col("first_sale").isNotNull()).select(
            *sessions_df.columns
        )
        days_df = closed_sessions_df.select(
            F.explode(
                F.sequence(extract_date("first_sale"), extract_date("last_sale"))
            ).alias("day")
        )
        session_uses_df = join_uses_to_sessions(
            uses_table.read(collect_distinct_days(days_df, "day")), closed_sessions_df
        )
        bursts_df = session_uses_df.groupBy(*sessions_df.columns).agg(
            count_distinct_keys(*_RECEIPT_ID_COLUMNS).alias("receipts")
        )
        _bursts_table(spark, folder).add(
            bursts_df.filter(F.col("receipts") >= min_receipts), batch_id
        )

    late_row_inputs = {
        "too_late": (eligible_df, to_utc_instant(F.expr(f"sale_time + INTERVAL {gap}")))
    }
    combined_df = sessions_df.unionByName(uses_df, allowMissingColumns=True)
    return start_with_late_row_capture(
        combined_df, late_row_inputs, folder, write_batch, trigger
    )


def join_uses_to_sessions(uses_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Join each card use to the session that contains it.

    The join key includes a 15-minute time bucket to spread a shared card's uses across tasks, because Spark does
    not handle skewed keys automatically in streaming queries.
    """

    def to_time_bucket(time_col: str) -> Column:
        return F.floor(F.unix_seconds(to_utc_instant(time_col)) / _TIME_BUCKET_SECONDS)

    session_buckets_df = sessions_df.withColumn(
        "slot",
        F.explode(
            F.sequence(to_time_bucket("first_sale"), to_time_bucket("last_sale"))
        ),
    )
    joined_df = join_null_safe(
        uses_df.withColumn("slot", to_time_bucket("sale_time")),
        session_buckets_df,
        (*_CARD_SHOP_KEY, "slot"),
    )
    return joined_df.filter(
        F.col("sale_time").between(F.col("first_sale"), F.col("last_sale"))
    ).drop("slot")


def read_card_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bursts from all sessions closed so far."""
    return _bursts_table(spark, folder).read().drop("batch_id")


def _bursts_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/bursts", _BURSTS_SCHEMA)
