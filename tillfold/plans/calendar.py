"""Promotion calendar tables: projects, items and offers derived from the denormalized journal export.

The export repeats a project on every row of its journals, offer lines, items and placements, so each table
deduplicates it first. Comparisons are null-safe, and strings must match exactly.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import extract_date, iso_weekday
from tillfold.functions.predicates import ascending
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import with_running_totals

CALENDAR_COLUMNS = (
    "project_id",
    "project_name",
    "project_group",
    "buyer_group",
    "channel",
    "from_date",
    "to_date",
    "journal_id",
    "journal_from",
    "description",
    "qty_min",
    "qty_max",
    "promo_value",
    "offer_name",
    "item_name",
    "previous_price",
    "placement",
)


def is_n_plus_one() -> Column:
    """Return whether the description matches a "buy n, get one more" offer, such as '2+1' or '3 + 1'."""
    return F.coalesce(F.col("description").rlike(r"\d\s*\+\s*\d"), F.lit(False))


def _quantity_limits() -> list[Column]:
    """Return `qty_min` and `qty_max`, replacing 0 (the export's value for no limit) with null."""
    return [
        F.when(F.col(limit) > 0, F.col(limit)).alias(limit)
        for limit in ("qty_min", "qty_max")
    ]


def _project_dates() -> list[Column]:
    return [extract_date(name).alias(name) for name in ("from_date", "to_date")]


def journal_items(journal: DataFrame) -> DataFrame:
    """Return the distinct items per project and journal. An extended project appears with both of its periods."""
    return journal.select(
        "project_id",
        *_project_dates(),
        "buyer_group",
        "channel",
        "project_group",
        "journal_id",
        "item_name",
    ).distinct()


def item_offer_terms(journal: DataFrame) -> DataFrame:
    """Return each item's distinct offers: n+1 offer text or previous price, quantity limits and promotion price."""
    return journal.select(
        "item_name",
        F.when(is_n_plus_one(), F.concat_ws(" ", "description", "offer_name")).alias(
            "offer_text"
        ),
        F.when(~is_n_plus_one(), F.col("previous_price")).alias("previous_price"),
        *_quantity_limits(),
        "promo_value",
    ).distinct()


def project_overview(journal: DataFrame, as_of: date) -> DataFrame:
    """Return one row per project with its overall date range and the number of days from `as_of` to its start."""
    projects = journal.groupBy("project_id").agg(
        F.min("project_group").alias("project_group"),
        extract_date(F.min("from_date")).alias("from_date"),
        extract_date(F.max("to_date")).alias("to_date"),
        F.min("buyer_group").alias("buyer_group"),
        F.min("channel").alias("channel"),
        F.count_distinct("item_name").alias("item_count"),
    )
    return projects.select(
        *projects.drop("item_count").columns,
        F.datediff("from_date", F.lit(as_of)).alias("days_until_start"),
        (F.datediff("to_date", "from_date") + 1).alias("duration_days"),
        iso_weekday("from_date").alias("start_weekday"),
        "item_count",
    )


def project_items(journal: DataFrame, project_id: str | None = None) -> DataFrame:
    """Return the offers and placements per project and item, optionally filtered to one `project_id`."""
    if project_id is not None:
        journal = journal.filter(F.col("project_id") == project_id)
    item_key = ("project_id", "item_name")
    previous = F.when(is_n_plus_one(), F.col("description")).otherwise(
        F.col("previous_price").cast("string")
    )
    offers = journal.select(
        *item_key,
        extract_date("journal_from").alias("start_date"),
        iso_weekday(extract_date("journal_from")).alias("start_weekday"),
        *_quantity_limits(),
        "description",
        "promo_value",
        previous.alias("previous"),
    ).distinct()
    placements = journal.groupBy(*item_key).agg(
        F.array_join(F.sort_array(F.collect_set("placement")), ", ").alias("placements")
    )
    return join_null_safe(offers, placements, item_key)


def project_outline(journal: DataFrame) -> DataFrame:
    """Return the calendar as a numbered outline, ordered by project, period and category manager."""
    entries = journal.groupBy("project_id", *_project_dates(), "buyer_group").agg(
        F.min("project_name").alias("project_name"),
        F.count_distinct("journal_id").alias("journals"),
    )
    order_by = ascending("project_id", "from_date", "to_date", "buyer_group")
    return with_running_totals(entries, order_by, {"outline_no": F.lit(1)}).select(
        "outline_no",
        "project_id",
        "project_name",
        "from_date",
        "to_date",
        "buyer_group",
        "journals",
    )
