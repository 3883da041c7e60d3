"""Maintain a deduplicated table of current receipt lines from a stream with duplicates, redeliveries and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import first_per_group
from tillfold.sinks.outputs import run_concurrently
from tillfold.sinks.stored import SHOP_BUCKETS, StoredTable
from tillfold.streaming.deliveries import drop_heartbeats
from tillfold.streaming.merging import MERGE_INTERVAL_BATCHES, MergeOnReadTable
from tillfold.streaming.writers import (
    AVAILABLE_NOW,
    BatchTable,
    Trigger,
    start_foreach_batch,
)

_CURRENT_LINES_SCHEMA = """
    oper_day date, shop bigint, till bigint, shift bigint, receipt_no bigint, line_no bigint,
    goods_code bigint, line_qty decimal(18,3), line_amount decimal(18,2), loaded_at timestamp_ntz
"""


def get_current_lines(lines: DataFrame) -> DataFrame:
    """Return each receipt's latest delivery, deduplicated by line number, keeping the row with the highest amount."""
    latest_loads_df = lines.groupBy(*RECEIPT_KEY).agg(
        F.max("loaded_at").alias("loaded_at")
    )
    latest_lines_df = join_null_safe(
        lines, latest_loads_df, latest_loads_df.columns, "left_semi"
    )
    sort_order = [F.desc(name) for name in ("line_amount", "line_qty", "goods_code")]
    return first_per_group(latest_lines_df, (*RECEIPT_KEY, "line_no"), sort_order)


def start_current_receipts(
    lines: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    merge_every: int = MERGE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Upsert each batch into `current`; rows with an incomplete receipt key or no line number go to `rejected`.

    Incoming and stored lines are deduplicated together by the same rule, so the upsert is idempotent and
    independent of arrival order. Superseded lines are hidden from readers immediately and removed from storage
    after at most `merge_every` batches; see `MergeOnReadTable`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        rejected_table = BatchTable(spark, f"{folder}/rejected", batch_df.schema)
        has_complete_key = all_not_null(*RECEIPT_KEY, "line_no")
        valid_df = batch_df.filter(has_complete_key).select(
            *StructType.fromDDL(_CURRENT_LINES_SCHEMA).names
        )
        writes = {
            "merge": lambda: _current_receipts_table(spark, folder).add(
                valid_df, batch_id, merge_every
            ),
            "reject": lambda: rejected_table.add(
                batch_df.filter(~has_complete_key), batch_id
            ),
        }
        run_concurrently(spark, writes)

    return start_foreach_batch(drop_heartbeats(lines), folder, write_batch, trigger)


def read_current_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current lines of all receipts processed so far."""
    return _current_receipts_table(spark, folder).read()


def _upsert_receipts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    incoming_keys_df = arrived.select(*RECEIPT_KEY).distinct()
    candidates_df = join_null_safe(
        stored, incoming_keys_df, RECEIPT_KEY, "left_semi"
    ).union(arrived.select(*stored.columns))
    return join_null_safe(stored, incoming_keys_df, RECEIPT_KEY, "left_anti").union(
        get_current_lines(candidates_df)
    )


def _current_receipts_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    base_table = StoredTable(
        spark, f"{folder}/current", _CURRENT_LINES_SCHEMA, "oper_day", SHOP_BUCKETS
    )
    return MergeOnReadTable(base_table, _CURRENT_LINES_SCHEMA, _upsert_receipts)
