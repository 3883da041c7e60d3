"""Streaming join of receipt lines to their discounts, regardless of which arrives first.

A stream-stream join would put every row of a batch into the executors' state stores, even rows resolved immediately.
Instead, each micro-batch uses a batch join, and only rows that can still match are kept, as Parquet under `waiting`.
This state alternates between two slots: a batch reads the previous slot and overwrites the other, so retries are safe.
"""

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfold.domain import LINE_KEY
from tillfold.functions.dates import to_utc_instant
from tillfold.functions.numbers import key_hash
from tillfold.operators.joins import join_lookup
from tillfold.operators.partitioning import num_shuffle_partitions
from tillfold.report.enrichment import align_discounts
from tillfold.sinks.files import Location, OwnFolder
from tillfold.sinks.outputs import save, run_concurrently, write_table
from tillfold.streaming.deliveries import (
    MAX_DELAY_HOURS,
    TOLERANCE_HOURS,
    is_heartbeat,
    drop_heartbeats,
)
from tillfold.streaming.writers import (
    AVAILABLE_NOW,
    BatchTable,
    Trigger,
    start_foreach_batch,
)

SALT_BUCKETS = 4

_MATCHED_LINES_SCHEMA = """
    oper_day date, shop bigint, till bigint, shift bigint, receipt_no bigint, line_no bigint,
    goods_code bigint, line_amount decimal(18,2), loaded_at timestamp_ntz,
    promo_code string, promo_qty decimal(18,3)
"""
_JOIN_SIDES = ("lines", "discounts")
_MICROSECONDS_PER_HOUR = 3_600_000_000
# Line keys with more rows than this are salted across several tasks.
_SKEW_THRESHOLD = 256
_ROWS_PER_TASK = 1_000_000


def start_discount_match(
    lines: DataFrame,
    discounts: DataFrame,
    folder: str,
    wait_hours: int = MAX_DELAY_HOURS,
    salts: int = SALT_BUCKETS,
    tolerance_hours: int = TOLERANCE_HOURS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Left join each line to the discounts loaded within `wait_hours` of it, appending unmatched lines on expiry.

    Both streams must arrive in `loaded_at` order, within `tolerance_hours`; later rows are written to
    `late_lines` and `late_discounts`. Rows are evicted from state when they can no longer match. Skewed line
    keys are salted across `salts` tasks by a hash, and only the discounts for those keys are replicated.
    """

    def tag_side(
        side: str, source_df: DataFrame, keyed_df: DataFrame, *value_cols: str | Column
    ) -> DataFrame:
        source_row = F.when(
            ~is_heartbeat(source_df), F.struct(*drop_heartbeats(source_df).columns)
        ).alias(f"late_{side}")
        tag_cols = F.lit(side).alias("side"), is_heartbeat(source_df).alias("heartbeat")
        return keyed_df.select(
            *tag_cols, *LINE_KEY, "loaded_at", *value_cols, source_row
        )

    salt = F.pmod(
        F.xxhash64("origin" if "origin" in lines.columns else "*"), F.lit(salts)
    ).alias("salt")
    combined_df = tag_side("lines", lines, lines, "line_amount", salt).unionByName(
        tag_side(
            "discounts",
            discounts,
            align_discounts(discounts),
            "promo_code",
            "promo_qty",
        ),
        allowMissingColumns=True,
    )
    wait_micros, tolerance_micros = (
        hours * _MICROSECONDS_PER_HOUR for hours in (wait_hours, tolerance_hours)
    )
    return start_foreach_batch(
        combined_df,
        folder,
        _BatchMatcher(folder, wait_micros, tolerance_micros, salts).store,
        trigger,
    )


def read_matched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines emitted so far, whether matched or expired without a match."""
    return _matches_table(spark, folder).read().drop("batch_id")


def read_pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of each `side` ('lines' or 'discounts') that can still match after the last batch."""
    slots = [
        slot
        for slot in (
            _state_location(spark, folder, 0),
            _state_location(spark, folder, 1),
        )
        if _read_progress(slot)
    ]
    if not slots:
        raise FileNotFoundError(f"No batch has been matched in {folder}")
    return spark.read.parquet(
        (max(slots, key=lambda slot: _read_progress(slot)["batch_id"]) / "rows").path
    )


def _matches_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, folder, _MATCHED_LINES_SCHEMA)


def _state_location(spark: SparkSession, folder: str, batch_id: int) -> Location:
    return Location(spark, f"{folder}/waiting/{batch_id % 2}")


def _read_progress(slot: Location) -> dict:
    """Return the slot's `batch_id`, `latest` load time per side and `watermark`, or an empty dict if unwritten."""
    progress_file = slot / "progress.json"
    return json.loads(progress_file.read_text()) if progress_file.exists() else {}


@dataclass(frozen=True)
class _BatchMatcher:
    """Joins one micro-batch with the pending state. Times, `wait` and `tolerance` are wall-clock microseconds."""

    folder: str
    wait: int
    tolerance: int
    salts: int

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_slot, current_slot = (
            _state_location(spark, self.folder, state_batch_id)
            for state_batch_id in (batch_id - 1, batch_id)
        )
        progress = (
            _read_progress(previous_slot)
            if batch_id
            else {"latest": dict.fromkeys(_JOIN_SIDES, 0), "watermark": 0}
        )
        if batch_id and progress.get("batch_id") != batch_id - 1:
            raise FileNotFoundError(
                f"{previous_slot.path} lacks the rows that were waiting; start the job in a new folder"
            )

        is_late = F.isnull("time") | (F.col("time") <= progress["watermark"])
        late_row_cols = {
            f"late_{side}": F.when(is_late, F.col(f"late_{side}"))
            for side in _JOIN_SIDES
        }
        batch_df = batch_df.withColumn(
            "time", F.unix_micros(to_utc_instant("loaded_at"))
        ).withColumns(late_row_cols)
        temp_dir = OwnFolder.create(
            Location(spark, f"{self.folder}/working/{uuid4().hex}")
        )
        try:
            staged_df = write_table(batch_df, (temp_dir / "arrived").path)
            latest_times = progress["latest"]
            side_stats_df = staged_df.groupBy("side").agg(
                F.max("time"), F.count_if(is_late & ~F.col("heartbeat"))
            )
            for side, max_time, late_count in side_stats_df.collect():
                latest_times[side] = max(latest_times[side], max_time or 0)
                if late_count:
                    late_df = staged_df.filter(F.isnotnull(f"late_{side}")).select(
                        f"late_{side}.*"
                    )
                    BatchTable(spark, f"{self.folder}/late_{side}", late_df.schema).add(
                        late_df, batch_id
                    )
            watermark = max(
                progress["watermark"], min(latest_times.values()) - self.tolerance
            )

            candidates_df = staged_df.filter(~is_late & ~F.col("heartbeat")).drop(
                "heartbeat", *late_row_cols
            )
            candidates_df = candidates_df.withColumns(
                {"matched": F.lit(False), "is_new": F.lit(True)}
            )
            if batch_id:
                state_df = spark.read.schema(candidates_df.schema).parquet(
                    (previous_slot / "rows").path
                )
                candidates_df = candidates_df.union(
                    state_df.withColumn("is_new", F.lit(False))
                )
            output_df, pending_df = self._match(candidates_df, watermark, temp_dir)
            writes = {
                "settled": lambda: _matches_table(spark, self.folder).add(
                    output_df, batch_id
                ),
                "waiting": lambda: save(pending_df, (current_slot / "rows").path),
            }
            run_concurrently(spark, writes)
        finally:
            temp_dir.remove()
        new_progress = {
            "batch_id": batch_id,
            "latest": latest_times,
            "watermark": watermark,
        }
        (current_slot / "progress.json").write_bytes(
            json.dumps(new_progress).encode(), replace=True
        )

    def _match(
        self, df: DataFrame, watermark: int, temp_dir: Location
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to emit (new matches and expired unmatched lines) and the rows that remain pending."""
        is_line = F.col("side") == "lines"
        can_match = F.col("time") > watermark - self.wait
        num_partitions = max(num_shuffle_partitions(df), df.count() // _ROWS_PER_TASK)
        keyed_df = self._with_spots(df, is_line, temp_dir)
        lines = (
            keyed_df.filter(is_line)
            .drop("promo_code", "promo_qty")
            .repartition(num_partitions, "spot")
        )

        def prepare_discounts(discounts: DataFrame) -> DataFrame:
            prefixed_cols = [
                F.col(name).alias(f"given_{name}")
                for name in ("spot", *LINE_KEY, "time", "is_new")
            ]
            return discounts.select(
                *prefixed_cols, "promo_code", "promo_qty"
            ).repartition(num_partitions, "given_spot")

        same_line_key = F.least(
            *[F.col(name).eqNullSafe(F.col(f"given_{name}")) for name in LINE_KEY]
        )
        within_window = F.abs(F.col("time") - F.col("given_time")) <= self.wait
        join_conditions = [
            F.col("spot") == F.col("given_spot"),
            same_line_key,
            within_window,
        ]
        is_expired_unmatched = ~F.col("matched") & ~can_match
        is_new_pair = F.col("is_new") | F.col("given_is_new")
        joined_df = lines.join(
            prepare_discounts(keyed_df.filter(~is_line)), join_conditions, "left"
        )
        output_df = joined_df.filter(
            F.when(F.isnull("given_spot"), is_expired_unmatched).otherwise(is_new_pair)
        )

        unexpired_lines = lines.filter(can_match)
        candidate_discounts = prepare_discounts(
            keyed_df.filter(~is_line & (F.col("time") > watermark - 2 * self.wait))
        )
        pending_lines = unexpired_lines.join(
            candidate_discounts, join_conditions, "left_semi"
        ).withColumn("matched", F.lit(True))
        pending_lines = pending_lines.union(
            unexpired_lines.join(candidate_discounts, join_conditions, "left_anti")
        ).drop("spot")
        return output_df, pending_lines.unionByName(
            df.filter(~is_line & can_match), allowMissingColumns=True
        ).drop("is_new")

    def _with_spots(
        self, df: DataFrame, is_line: Column, temp_dir: Location
    ) -> DataFrame:
        """Add `spot`, the hashed join key for lines and discounts. A skewed line key gets one value per salt."""
        df = df.withColumn("spot", key_hash(*LINE_KEY))
        skewed_keys_df = (
            df.filter(is_line)
            .groupBy("spot")
            .agg(F.count("*").alias("crowd"))
            .filter(F.col("crowd") > _SKEW_THRESHOLD)
        )
        skewed_keys_df = write_table(skewed_keys_df, (temp_dir / "crowds").path)
        if skewed_keys_df.isEmpty():
            return df
        salts = F.when(is_line, F.array(F.col("salt") % self.salts)).otherwise(
            F.lit(list(range(self.salts)))
        )
        salts = F.when(F.isnull("crowd"), F.lit([0])).otherwise(salts)
        salted_df = join_lookup(
            df, skewed_keys_df, ["spot"], ["salt"], "left"
        ).withColumn("offset", F.explode(salts))
        return salted_df.withColumn(
            "spot", F.col("spot").bitwiseXOR(F.col("offset"))
        ).select(*df.columns)
