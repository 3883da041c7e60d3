"""Archive of all line and discount deliveries, used to reproduce the report as of an earlier point in time.

At a given time, a receipt's visible rows are those of its latest delivery loaded before that time. Rows with a null in
the receipt key belong to no receipt and are never superseded. Times are wall-clock, and a date means the start of day.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.dates import wall_time_literal
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_lookup
from tillfold.report.enrichment import align_discounts
from tillfold.sinks.commits import CommitLog
from tillfold.sinks.days import DayPartitionedTable
from tillfold.sinks.files import Location
from tillfold.sinks.outputs import run_concurrently
from tillfold.sinks.scratch import materialize
from tillfold.sinks.stored import collect_distinct_days

_DELIVERY_KEY = (*RECEIPT_KEY, "loaded_at")
_DELIVERY_LINE_COLUMNS = ("line_no", "goods_code")
_LOAD_NO_COLUMN = "load_no"


class RetentionHorizonError(ValueError):
    """Raised when the requested time is before the retention horizon, so compaction may have deleted its rows."""


def _superseded(df: DataFrame) -> DataFrame:
    """Return the keys and `replaced_at` of superseded deliveries. The result is small, so wide rows need no shuffle."""
    next_loaded_at = F.lead("loaded_at").over(
        Window.partitionBy(*RECEIPT_KEY).orderBy("loaded_at")
    )
    deliveries_df = (
        df.filter(all_not_null(*_DELIVERY_KEY))
        .select(*_DELIVERY_KEY)
        .distinct()
        .withColumn("replaced_at", next_loaded_at)
    )
    return materialize(
        deliveries_df.filter(F.col("replaced_at").isNotNull()), "superseded"
    )


def _is_loaded_before(moment: date) -> Column:
    return F.col("loaded_at") < wall_time_literal(moment)


def _is_replaced_before(moment: date) -> Column:
    return F.col("replaced_at").isNotNull() & (
        F.col("replaced_at") < wall_time_literal(moment)
    )


def _exclude_deliveries(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        deliveries_df.select(*_DELIVERY_KEY),
        _DELIVERY_KEY,
        _DELIVERY_LINE_COLUMNS,
        "left_anti",
    )


def _to_datetime(moment: date) -> datetime:
    return datetime.fromisoformat(moment.isoformat())


class DeliveryArchive:
    """The `lines` and `discounts` tables under a directory, partitioned by operating day, with all input columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._stores = {
            name: DayPartitionedTable(spark, f"{folder}/{name}", "oper_day")
            for name in ("lines", "discounts")
        }
        root = Location(spark, folder)
        self._starts, self._loads, self._horizons = (
            CommitLog(root / name) for name in ("starts", "loads", "horizons")
        )
        # Cache keyed by (table name, latest committed load number).
        self._superseded: dict[tuple[str, int], DataFrame] = {}

    def load(self, lines_df: DataFrame, discounts_df: DataFrame, name: str) -> None:
        """Atomically append rows to both tables as new files, unless a load with this `name` is already committed.

        Rows written by an interrupted load are never visible and are deleted by the next compaction.
        """
        if not self._loads.table("name string").filter(F.col("name") == name).isEmpty():
            return
        load_no = self._starts.last() + 1
        self._starts.add(load_no, name=name)
        input_dfs = {"lines": lines_df, "discounts": align_discounts(discounts_df)}
        tagged_dfs = {
            table_name: df.withColumn(_LOAD_NO_COLUMN, F.lit(load_no))
            for table_name, df in input_dfs.items()
        }
        run_concurrently(
            self._spark,
            {
                table_name: partial(self._stores[table_name].append, df)
                for table_name, df in tagged_dfs.items()
            },
        )
        self._loads.add(load_no, name=name)

    def horizon(self) -> datetime:
        """Return the retention horizon, the earliest time that can still be queried."""
        commit_no = self._horizons.last()
        return (
            datetime.fromisoformat(self._horizons.read(commit_no)["moment"])
            if commit_no
            else datetime.min
        )

    def stored(self, table_name: str) -> DataFrame:
        """Return all committed rows of 'lines' or 'discounts' that compaction has not deleted."""
        return (
            self._stores[table_name]
            .read()
            .filter(self._is_loaded())
            .drop(_LOAD_NO_COLUMN)
        )

    def as_of(self, moment: date) -> tuple[DataFrame, DataFrame]:
        """Return the lines and discounts visible at `moment`. Raise `RetentionHorizonError` if it is before the horizon."""
        self._refuse_before_horizon(moment)

        def read_visible_rows(table_name: str) -> DataFrame:
            superseded_df = self._superseded_in(table_name).filter(
                _is_replaced_before(moment)
            )
            return _exclude_deliveries(
                self.stored(table_name).filter(_is_loaded_before(moment)), superseded_df
            )

        return tuple(
            run_concurrently(
                self._spark,
                {
                    table_name: partial(read_visible_rows, table_name)
                    for table_name in self._stores
                },
            ).values()
        )

    def row_counts(
        self, table_name: str, group_cols: Sequence[str], as_of_times: Sequence[date]
    ) -> DataFrame:
        """Count visible rows (`shown_rows`) and total rows (`stored_rows`) per group and `as_of` time.

        Groups with no visible rows at a given time are omitted for that time. The table is scanned once for all
        `as_of_times`. Raise `RetentionHorizonError` if any of them is before the horizon.
        """
        self._refuse_before_horizon(min(as_of_times, key=_to_datetime))
        joined_df = join_lookup(
            self.stored(table_name),
            self._superseded_in(table_name),
            _DELIVERY_KEY,
            _DELIVERY_LINE_COLUMNS,
            "left",
        )

        def count_visible_at(moment: date) -> Column:
            visible_count = F.count_if(
                _is_loaded_before(moment) & ~_is_replaced_before(moment)
            )
            return F.struct(
                F.lit(moment).alias("as_of"), visible_count.alias("shown_rows")
            )

        visible_counts = F.array(*map(count_visible_at, as_of_times))
        counts_df = joined_df.groupBy(*group_cols).agg(
            visible_counts.alias("shown"), F.count("*").alias("stored_rows")
        )
        return counts_df.select(*group_cols, F.inline("shown"), "stored_rows").filter(
            F.col("shown_rows") > 0
        )

    def compact(self, horizon: date) -> None:
        """Delete rows that are never visible from the horizon onward and merge small files.

        Only affected day partitions are rewritten. The horizon never moves backward and is committed first, so an
        interrupted compaction cannot cause incorrect point-in-time results.
        """
        if _to_datetime(horizon) > self.horizon():
            self._horizons.add(self._horizons.last() + 1, moment=_to_datetime(horizon))
        horizon, is_committed = self.horizon(), self._is_loaded()

        def compact_table(name: str) -> None:
            table = self._stores[name]
            superseded_df = self._superseded_in(name)
            expired_df = superseded_df.filter(_is_replaced_before(horizon))
            affected_days = (
                collect_distinct_days(expired_df, "oper_day") | table.fragmented_days()
            )
            if self._stopped_loads():
                affected_days |= collect_distinct_days(
                    table.read().filter(~is_committed), "oper_day"
                )
            table.rewrite(
                affected_days,
                lambda existing_df: _exclude_deliveries(
                    existing_df.filter(is_committed), expired_df
                ),
            )
            self._superseded[name, self._loads.last()] = superseded_df.filter(
                ~_is_replaced_before(horizon)
            )

        run_concurrently(
            self._spark, {name: partial(compact_table, name) for name in self._stores}
        )

    def _refuse_before_horizon(self, moment: date) -> None:
        if _to_datetime(moment) < self.horizon():
            raise RetentionHorizonError(
                f"{moment} is before the horizon, {self.horizon()}"
            )

    def _superseded_in(self, table_name: str) -> DataFrame:
        """Return the table's superseded deliveries. Only a load can add to them, so the result is cached per load."""
        cache_key = table_name, self._loads.last()
        if cache_key not in self._superseded:
            self._superseded[cache_key] = _superseded(self.stored(table_name))
        return self._superseded[cache_key]

    def _stopped_loads(self) -> set[int]:
        return set(self._starts.numbers()) - set(self._loads.numbers())

    def _is_loaded(self) -> Column:
        return (F.col(_LOAD_NO_COLUMN) <= self._loads.last()) & ~F.col(
            _LOAD_NO_COLUMN
        ).isin(list(self._stopped_loads()))
