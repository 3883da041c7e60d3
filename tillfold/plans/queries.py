"""Promotion calendar and schedule queries that read from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillfold.plans import calendar, schedule
from tillfold.sources.tables import Tables

# Default as-of date for reports and calendars. Never derived from the system clock.
REPORT_DATE = date(2025, 4, 29)


def journal_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items per project and journal."""
    return calendar.journal_items(Tables(spark, data_dir).journal)


def item_offer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's distinct offers: n+1 offer text or previous price, quantity limits and promotion price."""
    return calendar.item_offer_terms(Tables(spark, data_dir).journal)


def project_overview(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the calendar overview: each project's type, period, days until start, duration and item count."""
    return calendar.project_overview(Tables(spark, data_dir).journal, as_of)


def project_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return project details: each item's start date, quantity limits, offer type, prices and placements."""
    return calendar.project_items(Tables(spark, data_dir).journal)


def project_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar as a numbered outline, ordered by project, period and category manager."""
    return calendar.project_outline(Tables(spark, data_dir).journal)


def daily_promo_load(
    spark: SparkSession, data_dir: str, year: int = REPORT_DATE.year
) -> DataFrame:
    """Count active promotions and promoted items per day and sales channel in `year`."""
    return schedule.daily_promo_load(Tables(spark, data_dir).journal, year)


def overlapping_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of planned promotions with overlapping periods for the same item."""
    return schedule.overlapping_promotions(Tables(spark, data_dir).journal)


def item_promo_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each item's promotions into contiguous periods and compute the gaps between them."""
    return schedule.item_promo_spells(Tables(spark, data_dir).journal)
