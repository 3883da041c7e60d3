"""Forecast next week's daily units per item from its sales history and the promotion plan.

Units are modelled as an item level multiplied by a day effect. The effects of weekday, discount depth,
bundle offers and the post-promotion dip are shared by all items and fitted by Poisson regression. The
level is the item's recent sales with those effects divided out. If a promotion in the forecast window
has already started, the level is adjusted toward the sales observed during that promotion.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.numbers import (
    clamp,
    coalesce_zero,
    sum_quantity,
    ratio,
    ratio_or_null,
)
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.plans.schedule import (
    item_periods,
    expand_to_trading_days,
    filter_released,
    trading_days,
)
from tillfold.sinks.scratch import materialize
from tillfold.sources.literals import create_single_column_df

log = logging.getLogger(__name__)

_DIP_DAYS = 7
_HALF_LIFE_DAYS = 21
# Prior strength: the units of evidence a promotion needs to carry the same weight as the item's level.
_PRIOR_UNITS = 10
_NAIVE_MEAN_DAYS = 49
_ITEM_DAY_KEYS = ("goods_code", "oper_day")
_CONDITION_COLUMNS = ("weekday", "promoted", "depth", "bundle", "dip")

FORECAST_COLUMNS = {
    "model": "forecast_units",
    "week_before": "week_before_units",
    "mean": "mean_units",
}


def forecast_demand(
    lines: DataFrame, journal: DataFrame, start: date, min_quiet_days: int = 7
) -> DataFrame:
    """Return `actual_units` and the `FORECAST_COLUMNS` for each known item over the seven days from `start`.

    Sales on or after `start` are reported as actuals and never leak into a forecast. Day effects are fitted on items
    with at least `min_quiet_days` of history outside promotions and their dips. `fitted_by` is "poisson_regression",
    or "level_only" if no item qualifies, in which case every day has the same effect.
    """
    item_days = materialize(_build_item_days(lines, journal, start), "article-days")
    age_days = F.datediff(F.lit(start), "oper_day")
    past_units = F.when(age_days > 0, F.col("units").cast("double"))
    item_window = Window.partitionBy("goods_code")
    promo_window = Window.partitionBy("goods_code", "journal_id")

    weight = F.when(age_days > 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    weighted_units = F.sum(weight * past_units)
    exposure = F.sum(weight * F.col("effect"))
    level = ratio(
        coalesce_zero(weighted_units.over(promo_window)) + _PRIOR_UNITS,
        coalesce_zero(exposure.over(promo_window))
        + _PRIOR_UNITS * F.col("exposure_per_unit"),
    )
    week_lag_window = item_window.orderBy(F.unix_date("oper_day")).rangeBetween(-7, -7)
    item_stats = {
        "exposure_per_unit": ratio(
            exposure.over(item_window), weighted_units.over(item_window)
        ),
        "week_before_units": coalesce_zero(F.sum(past_units).over(week_lag_window)),
        "mean_units": coalesce_zero(
            F.sum(F.when(age_days <= _NAIVE_MEAN_DAYS, past_units)).over(item_window)
        )
        / _NAIVE_MEAN_DAYS,
    }
    effect, method = _fit_day_effect(item_days.filter(age_days > 0), min_quiet_days)
    return (
        item_days.withColumns({"effect": effect, "fitted_by": F.lit(method)})
        .withColumns(item_stats)
        .withColumn("forecast_units", coalesce_zero(level * F.col("effect")))
        .filter(age_days <= 0)
        .select(
            "goods_code",
            "oper_day",
            F.col("units").alias("actual_units"),
            *FORECAST_COLUMNS.values(),
            "fitted_by",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the RMSE and MAE of the model and of each naive forecast."""
    errors = [
        (F.col(column) - F.col("actual_units")).alias(method)
        for method, column in FORECAST_COLUMNS.items()
    ]
    return (
        forecast.unpivot([], errors, "method", "error")
        .groupBy("method")
        .agg(
            F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
        )
    )


def _build_item_days(lines: DataFrame, journal: DataFrame, start: date) -> DataFrame:
    """Return units and planned conditions per trading or forecast day for each item sold before `start`."""
    forecast_dates = [start + timedelta(days=offset) for offset in range(7)]
    sales = lines.filter(
        all_not_null("goods_code")
        & (F.col("line_qty") > 0)
        & (F.col("oper_day") <= forecast_dates[-1])
    )
    history = sales.filter(F.col("oper_day") < start)
    calendar = history.select("oper_day").union(
        create_single_column_df(lines.sparkSession, "oper_day date", forecast_dates)
    )
    item_days = (
        history.select("goods_code")
        .distinct()
        .withColumn("calendar", trading_days(calendar))
        .select("goods_code", F.explode("calendar").alias("oper_day"))
    )
    daily_units = sales.groupBy(*_ITEM_DAY_KEYS).agg(
        sum_quantity("line_qty").alias("units")
    )
    item_days = join_null_safe(
        join_null_safe(item_days, daily_units, _ITEM_DAY_KEYS, "left"),
        _build_planned_days(journal, calendar),
        _ITEM_DAY_KEYS,
        "left",
    )
    return item_days.select(
        *_ITEM_DAY_KEYS,
        coalesce_zero("units").alias("units"),
        "offer.journal_id",
        F.weekday("oper_day").alias("weekday"),
        F.col("offer").isNotNull().alias("promoted"),
        coalesce_zero("offer.depth").alias("depth"),
        F.col("offer.bundle").eqNullSafe(True).alias("bundle"),
        F.col("dip").eqNullSafe(True).alias("dip"),
    )


def _build_planned_days(journal: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the active `offer` with the deepest discount per item and day, or else flag a post-promotion `dip`."""
    depth = F.round(clamp(1 - ratio_or_null("promo_value", "previous_price"), 0, 1), 2)
    offer = F.struct(
        depth.alias("depth"),
        (coalesce_zero("qty_min") > 1).alias("bundle"),
        "journal_id",
    )
    return (
        expand_to_trading_days(
            item_periods(filter_released(journal)), calendar, days_after=_DIP_DAYS
        )
        .groupBy(F.col("item_id").alias("goods_code"), "oper_day")
        .agg(
            F.max(F.when(F.col("oper_day") <= F.col("last_day"), offer)).alias("offer")
        )
        .withColumn("dip", F.col("offer").isNull())
    )


def _fit_day_effect(history: DataFrame, min_quiet_days: int) -> tuple[Column, str]:
    """Fit the multiplicative effect of a day's conditions on baseline units; return it with the method name.

    Days with identical conditions are pre-aggregated, which shrinks the input without changing the Poisson fit.
    """
    item_window = Window.partitionBy("goods_code")
    baseline_units = F.when(
        ~F.col("promoted") & ~F.col("dip"), F.col("units").cast("double")
    )
    features = [F.col("weekday") == weekday for weekday in range(1, 7)] + list(
        map(F.col, _CONDITION_COLUMNS[1:])
    )
    features = [feature.cast("double") for feature in features]
    training_df = (
        history.withColumns(
            {
                "usual": F.avg(baseline_units).over(item_window),
                "quiet_days": F.count(baseline_units).over(item_window),
            }
        )
        .filter((F.col("quiet_days") >= min_quiet_days) & (F.col("usual") > 0))
        .groupBy(*_CONDITION_COLUMNS)
        .agg(
            F.sum("units").cast("double").alias("label"),
            F.log(F.sum("usual")).alias("offset"),
        )
    )
    training_df = materialize(training_df, "conditions")
    if training_df.isEmpty():
        log.warning(
            "No article has %d quiet days, so weekdays and promotions are left out",
            min_quiet_days,
        )
        return F.lit(1.0), "level_only"
    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=1e-4, tol=1e-3
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = [
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    ]
    return F.exp(sum(terms, F.lit(model.intercept))), "poisson_regression"
