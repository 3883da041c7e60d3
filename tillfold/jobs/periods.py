"""Daily promotion summaries that roll up to any date range with exact distinct receipt counts.

Distinct counts are not additive, but sets can be unioned. Each receipt gets a stable surrogate key (`serial`), and
each day stores a promotion's receipts as sparse sorted arrays of those keys. Serials are assigned in day and shop
order, so a day's receipts fall into few buckets. Each array covers one bucket of 32,768 serials, and deduplication
is keyed by receipt, so no promotion becomes a hot key.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfold.domain import SHOP_DAY_KEY
from tillfold.functions.dates import is_on_days, week_start
from tillfold.functions.numbers import sum_money, sum_if
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import top_k, with_running_totals
from tillfold.report.enrichment import get_rows_for_totals, exclude_from_rankings
from tillfold.report.rankings import SHOWN
from tillfold.report.rules import BY_NAME, ReportRules
from tillfold.sinks.commits import AppendOnlyRunTables
from tillfold.sinks.scratch import materialize
from tillfold.sinks.stored import StoredTable, collect_distinct_days

_PROMOTION_KEY = ("promo_name", "mechanic")
_BUCKET_BITS = 15
_SUMMARIES_SCHEMA = """
    oper_day date, promo_name string, mechanic string, bucket bigint, receipts array<smallint>,
    sales decimal(28,2), discount decimal(28,2)
"""


def _sum_amounts() -> list[Column]:
    return [sum_money(name).alias(name) for name in ("sales", "discount")]


def _explode_receipts(summaries: DataFrame) -> DataFrame:
    """Explode the receipt arrays into one row per `serial`. Only an array's first row carries its amounts."""
    exploded_df = summaries.select(
        "*", F.posexplode("receipts").alias("place", "offset")
    )
    amounts = [
        F.when(F.col("place") == 0, F.col(name)).alias(name)
        for name in ("sales", "discount")
    ]
    serial = F.shiftleft("bucket", _BUCKET_BITS) + F.col("offset")
    return exploded_df.select(
        "oper_day", *_PROMOTION_KEY, serial.alias("serial"), *amounts
    )


def _aggregate_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = (
        _explode_receipts(summaries)
        .groupBy(*keys)
        .agg(F.count_distinct("serial").alias("receipts"), *_sum_amounts())
    )
    return totals.select(*keys, "sales", "receipts", "discount")


class DailySummaryStore:
    """Daily summaries under a folder. `rules` define how receipts and lines are counted and must not change between runs."""

    def __init__(self, spark: SparkSession, folder: str, rules: ReportRules = BY_NAME):
        self._rules = rules
        self._numbering = AppendOnlyRunTables(spark, f"{folder}/numbering")
        self._summaries = StoredTable(
            spark, f"{folder}/summaries", _SUMMARIES_SCHEMA, "oper_day"
        )

    def store(
        self, enriched: DataFrame, days: Collection[date | None] | None = None
    ) -> None:
        """Add or overwrite the partitions for `days`, by default all days in the input. None selects the null day.

        A listed day with no rows is cleared. Days can be written in any order, and other days are left unchanged.
        """
        receipt_key = self._rules.receipt_key
        filtered_df = (
            enriched if days is None else enriched.filter(is_on_days("oper_day", days))
        )
        promo_receipts = get_rows_for_totals(
            filtered_df, self._rules, per_promotion=True
        )
        promo_receipts = promo_receipts.withColumnsRenamed(
            {"line_amount": "sales", "line_discount": "discount"}
        )
        group_keys = dict.fromkeys((*SHOP_DAY_KEY, *receipt_key, *_PROMOTION_KEY))
        promo_receipts = materialize(
            promo_receipts.groupBy(*group_keys).agg(*_sum_amounts()), "uses"
        )
        offset = (F.col("serial") % 2**_BUCKET_BITS).cast("smallint")
        summaries = (
            join_null_safe(promo_receipts, self._serials(promo_receipts), receipt_key)
            .groupBy(
                "oper_day",
                *_PROMOTION_KEY,
                F.shiftright("serial", _BUCKET_BITS).alias("bucket"),
            )
            .agg(F.sort_array(F.collect_set(offset)).alias("receipts"), *_sum_amounts())
        )
        self._summaries.rewrite(
            lambda _: summaries,
            collect_distinct_days(promo_receipts, "oper_day") if days is None else days,
        )

    def promo_summary(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Return the `promo_summary` for an inclusive date range. Null days are included only if neither bound is set."""
        return _aggregate_summaries(self._between(first_day, last_day), _PROMOTION_KEY)

    def top_promos_by_receipts(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        k: int = SHOWN,
    ) -> DataFrame:
        """Return the top `k` promotions by distinct receipt count in the date range."""
        totals = _aggregate_summaries(
            exclude_from_rankings(self._between(first_day, last_day), self._rules),
            ["promo_name"],
        )
        return top_k(
            totals.select("promo_name", "receipts"),
            [F.desc("receipts"), F.asc_nulls_last("promo_name")],
            k,
        )

    def calendar_summary(self) -> DataFrame:
        """Return the `promo_summary` for every `period` and its start date, `from_day`.

        Periods are 'week' and 'four_weeks' starting on each Monday, 'month', and 'all', which has no start date and
        is the only one to include rows with a null day. A receipt counts towards a period unless its previous day with
        the same promotion is also in that period, so receipts are scanned once and only their counts are fanned out.
        """
        receipt_window = Window.partitionBy("serial", *_PROMOTION_KEY).orderBy(
            F.asc_nulls_last("oper_day")
        )
        promo_receipts = _explode_receipts(self._summaries.read()).withColumn(
            "previous", F.lag("oper_day").over(receipt_window)
        )
        promo_receipts = promo_receipts.withColumns(
            {"week": week_start("oper_day"), "month": F.trunc("oper_day", "MM")}
        )
        partial_totals = promo_receipts.groupBy(
            "week", "month", "previous", *_PROMOTION_KEY
        ).agg(F.count("*").alias("uses"), *_sum_amounts())
        periods = [
            ("week", F.col("week")),
            *[("four_weeks", F.date_sub("week", 7 * weeks)) for weeks in range(4)],
            ("month", F.col("month")),
            ("all", F.lit(None).cast("date")),
        ]
        period_array = F.array(
            *[
                F.struct(F.lit(name).alias("period"), start.alias("from_day"))
                for name, start in periods
            ]
        )
        exploded_df = partial_totals.select("*", F.inline(period_array)).filter(
            "period = 'all' OR from_day IS NOT NULL"
        )
        is_first_in_period = F.isnull("previous") | (
            F.col("previous") < F.col("from_day")
        )
        keys = ("period", "from_day", *_PROMOTION_KEY)
        totals = exploded_df.groupBy(*keys).agg(
            sum_if(is_first_in_period, "uses").alias("receipts"), *_sum_amounts()
        )
        return totals.select(*keys, "sales", "receipts", "discount")

    def _between(self, first_day: date | None, last_day: date | None) -> DataFrame:
        df = self._summaries.read()
        df = df.filter(F.col("oper_day") >= first_day) if first_day else df
        return df.filter(F.col("oper_day") <= last_day) if last_day else df

    def _serials(self, promo_receipts: DataFrame) -> DataFrame:
        """Look up or assign each receipt's `serial`. New serials are committed before any summary can reference them."""
        receipt_key = list(self._rules.receipt_key)
        commits = self._numbering.commits
        run_no = commits.last() + 1
        last_commit = (
            commits.read(run_no - 1)
            if run_no > 1
            else {"given": 0, "receipt_key": receipt_key}
        )
        if last_commit["receipt_key"] != receipt_key:
            raise ValueError(
                f"These summaries tell receipts apart by {last_commit['receipt_key']}, not by {receipt_key}"
            )
        schema = promo_receipts.select(
            *receipt_key, F.lit(0).cast("long").alias("serial")
        ).schema
        existing_serials = self._numbering.read("serials", schema).drop("run_no")

        first_seen_aggs = [F.min(name).alias(f"first_{name}") for name in SHOP_DAY_KEY]
        receipts = materialize(
            join_null_safe(
                promo_receipts.groupBy(*receipt_key).agg(*first_seen_aggs),
                existing_serials,
                receipt_key,
                "left",
            ),
            "receipts",
        )
        is_new = F.col("serial").isNull()
        new_serials = with_running_totals(
            receipts.filter(is_new),
            ["first_oper_day", "first_shop", *receipt_key],
            {"no": F.lit(1)},
        )
        new_serials = new_serials.select(
            *receipt_key, (F.col("no") + last_commit["given"]).alias("serial")
        )
        new_serials = self._numbering.write("serials", run_no, new_serials)
        commits.add(
            run_no,
            given=last_commit["given"] + new_serials.count(),
            receipt_key=receipt_key,
        )
        return receipts.filter(~is_new).select(*new_serials.columns).union(new_serials)
