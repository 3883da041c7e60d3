"""Resumable backfill of the daily promotion summary over the full history."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import is_on_days
from tillfold.report.enrichment import align_discounts, enrich
from tillfold.report.rules import BY_NAME, ReportRules
from tillfold.report.summaries import promo_summary
from tillfold.sinks.files import Location
from tillfold.sinks.stored import StoredTable, collect_distinct_days
from tillfold.sources.literals import create_single_column_df

_SUMMARIES_SCHEMA = """
    oper_day date, promo_name string, mechanic string,
    sales decimal(28,2), receipts bigint, discount decimal(28,2), attempt int
"""
_FINISHED_DAYS_SCHEMA = "oper_day date, attempt int"


def backfill_daily_summaries(
    lines: DataFrame,
    discounts: DataFrame,
    dictionary: DataFrame,
    folder: str,
    before: date | None = None,
    days_per_step: int = 31,
    rules: ReportRules = BY_NAME,
) -> DataFrame:
    """Write summaries for all pending days, or only those `before` a date, and return the summary table.

    Days are processed oldest first in batches of `days_per_step` and checkpointed only after they are written, so
    a restart skips finished days and overwrites partially written ones. Lines with a null day are processed last.
    The `attempt` column identifies the run that wrote each row.
    """
    spark = lines.sparkSession
    summaries = StoredTable(
        spark, f"{folder}/summaries", _SUMMARIES_SCHEMA, day_col="oper_day"
    )
    checkpoint = StoredTable(spark, f"{folder}/finished_days", _FINISHED_DAYS_SCHEMA)
    pending_days = collect_distinct_days(lines, "oper_day") - collect_distinct_days(
        checkpoint.read(), "oper_day"
    )
    attempt = F.lit(_begin_attempt(Location(spark, f"{folder}/attempts")))
    discounts = align_discounts(discounts)

    for days in _batch_pending_days(pending_days, before, days_per_step):
        batch_filter = is_on_days("oper_day", days)
        enriched = enrich(
            lines.filter(batch_filter),
            discounts.filter(batch_filter),
            dictionary,
            rules,
        )
        summaries.put(
            promo_summary(enriched, rules, per=["oper_day"]).withColumn(
                "attempt", attempt
            )
        )
        checkpoint.append(
            create_single_column_df(spark, "oper_day date", days).withColumn(
                "attempt", attempt
            )
        )
    return summaries.read()


def _begin_attempt(attempts_dir: Location) -> int:
    attempt_no = len(attempts_dir.children()) + 1
    (attempts_dir / str(attempt_no)).touch()
    return attempt_no


def _batch_pending_days(
    pending_days: set[date | None], before: date | None, batch_size: int
) -> Iterator[list[date | None]]:
    days = sorted(
        day for day in pending_days if day and (before is None or day < before)
    )
    for start in range(0, len(days), batch_size):
        yield days[start : start + batch_size]
    if None in pending_days and before is None:
        yield [None]
