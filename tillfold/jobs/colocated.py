"""Co-bucketed line and discount tables that reports can join without a shuffle.

Both tables are bucketed on a stored hash of the line key. This costs one shuffle when a day is written and saves a
shuffle of each table in every report that reads it. Adaptive query execution cannot split a bucket, so prefer the
shuffle join in `report.enrichment` when the data is heavily skewed towards a single line key.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY
from tillfold.functions.dates import is_on_days
from tillfold.functions.numbers import key_hash
from tillfold.operators.joins import join_on_stored_hash
from tillfold.report.enrichment import (
    REPORTED_LINE_COLUMNS,
    align_discounts,
    attach_promo_names,
)
from tillfold.sinks.buckets import BucketedTable
from tillfold.sinks.outputs import run_concurrently

_HASH_COLUMN = "line_hash"


class ColocatedSales:
    """The bucketed `lines` and `discounts` tables stored under a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._lines = BucketedTable(spark, f"{folder}/lines")
        self._discounts = BucketedTable(spark, f"{folder}/discounts")

    def put_days(
        self, lines: DataFrame, discounts: DataFrame, buckets: int | None = None
    ) -> None:
        """Add or overwrite, in each table, the day partitions present in that table's input.

        The first call fixes the schema and the number of `buckets`, which sets the number of join tasks and defaults
        to the number of cores.
        """

        def write_bucketed(table: BucketedTable, df: DataFrame) -> None:
            # Equal keys produce the same hash only if their types match.
            df = df.withColumns(
                {key: F.col(key).cast("long") for key in LINE_KEY if key != "oper_day"}
            )
            df = df.withColumn(_HASH_COLUMN, key_hash(*LINE_KEY))
            table.create(
                df,
                "oper_day",
                _HASH_COLUMN,
                buckets or df.sparkSession.sparkContext.defaultParallelism,
            )
            table.put(df)

        steps = {
            "lines": partial(write_bucketed, self._lines, lines),
            "discounts": partial(
                write_bucketed, self._discounts, align_discounts(discounts)
            ),
        }
        run_concurrently(lines.sparkSession, steps)

    def joined(
        self,
        days: Collection[date | None] | None = None,
        columns: Collection[str] = ("promo_code", "promo_qty"),
    ) -> DataFrame:
        """Return the same rows as `attach_discounts` using a bucketed join, optionally filtered to `days`."""
        day_filter = F.lit(True) if days is None else is_on_days("oper_day", days)
        discounts = (
            self._discounts.read()
            .filter(day_filter)
            .select(_HASH_COLUMN, *LINE_KEY, *columns)
        )
        return join_on_stored_hash(
            self._lines.read().filter(day_filter),
            discounts,
            LINE_KEY,
            _HASH_COLUMN,
            "left",
        ).drop(_HASH_COLUMN)

    def named(
        self, dictionary: DataFrame, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Return the same rows as `attach_promotions`. Names are joined last, so bucketing applies even with a large dictionary."""
        joined_df = self.joined(days).select(
            *REPORTED_LINE_COLUMNS, "promo_code", "promo_qty"
        )
        return attach_promo_names(joined_df, dictionary)
