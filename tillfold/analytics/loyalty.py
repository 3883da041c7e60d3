"""Repeat purchase and retention analysis for loyalty card holders.

Discounts are pre-aggregated to one row per card and day or week, so window partition size is bounded by
the date range, even for the heavily skewed guest card that all tills share.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.domain import TICKET_CODE
from tillfold.functions.dates import extract_date, week_start
from tillfold.functions.numbers import ratio
from tillfold.functions.predicates import all_not_null, ascending_key


def get_card_visits(discounts: DataFrame) -> DataFrame:
    """Return one row per card and `day` with a discount; `used_ticket` flags use of the repeat-purchase ticket."""
    return (
        discounts.filter(all_not_null("card_number", "sale_time"))
        .groupBy("card_number", extract_date("sale_time").alias("day"))
        .agg(
            F.bool_or(F.col("promo_code").eqNullSafe(TICKET_CODE)).alias("used_ticket")
        )
    )


def ticket_repeat_purchase(discounts: DataFrame, within_days: int = 14) -> DataFrame:
    """Compute the weekly repeat visit rate and mean days to return for visits with and without the ticket.

    Visits in the last `within_days` days of the data are excluded because their follow-up period is incomplete.
    """
    latest_day = (
        discounts.filter(F.col("card_number").isNotNull())
        .agg(extract_date(F.max("sale_time")))
        .scalar()
    )
    gap_days = F.datediff(
        F.lead("day").over(Window.partitionBy("card_number").orderBy("day")), "day"
    )
    return (
        get_card_visits(discounts)
        .withColumn("days_to_return", F.when(gap_days <= within_days, gap_days))
        .filter(F.datediff(latest_day, "day") >= within_days)
        .groupBy(week_start("day").alias("week_start"), "used_ticket")
        .agg(
            F.count("*").alias("visits"),
            F.count("days_to_return").alias("returned"),
            ratio(F.count("days_to_return"), F.count("*")).alias("return_rate"),
            F.avg("days_to_return").alias("mean_days_to_return"),
        )
    )


def promo_cohort_retention(discounts: DataFrame) -> DataFrame:
    """Compute weekly card retention, with cohorts defined by the week and `advert_type` of the first discount."""
    sort_key = ascending_key("sale_time", -F.col("discount_amount"), "advert_type")
    card_weeks = (
        discounts.filter(all_not_null("card_number", "sale_time"))
        .groupBy("card_number", week_start("sale_time").alias("week"))
        .agg(
            F.min(F.struct(sort_key, "advert_type"))["advert_type"].alias("first_type")
        )
    )
    card_window = Window.partitionBy("card_number").orderBy("week")
    cohort_cols = {
        "cohort_week": F.first("week").over(card_window),
        "first_type": F.first("first_type").over(card_window),
    }
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every card is active in its cohort's first week, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_cards").over(Window.partitionBy(*cohort_cols))
    return (
        card_weeks.withColumns(cohort_cols)
        .groupBy(*cohort_cols, weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_cards"))
        .withColumn("cohort_cards", cohort_size)
        .withColumn("retention", ratio("active_cards", "cohort_cards"))
    )
