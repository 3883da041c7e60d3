"""Run the models on a data directory. Predictions are backtested: made as of a past date and shown with actuals."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillfold.models import (
    elasticity,
    forecast,
    incrementality,
    mechanics,
    offers,
    propensity,
    segments,
)
from tillfold.sinks.outputs import write_table
from tillfold.sinks.scratch import create_scratch_folder
from tillfold.sources.tables import Tables

log = logging.getLogger(__name__)

FORECAST_START = date(2025, 4, 7)
CAMPAIGN_START = date(2025, 3, 31)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of each item's daily units with respect to the price paid."""
    return elasticity.price_elasticity(Tables(spark, data_dir).lines)


def promo_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast each item's daily units for the week beginning on `start`.

    The forecast is written to `folder` (a scratch folder by default), along with its error metrics and the naive ones.
    """
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "forecast")
    forecast_df = write_table(
        forecast.forecast_demand(tables.lines, tables.journal, start),
        f"{folder}/forecast",
    )
    for method, rmse, mae in write_table(
        forecast.forecast_errors(forecast_df), f"{folder}/forecast_errors"
    ).collect():
        log.info("Forecast by %s: RMSE %.3f, MAE %.3f", method, rmse, mae)
    return forecast_df.select(
        "goods_code", "oper_day", "actual_units", "forecast_units"
    )


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into four segments by basket size, basket value and discount usage."""
    return segments.shop_segments(Tables(spark, data_dir).lines)


def card_offer_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = CAMPAIGN_START
) -> DataFrame:
    """Recommend ten items per loyalty card that it has not yet bought at a discount."""
    discounts = Tables(spark, data_dir).discounts
    return offers.with_later_purchases(
        offers.recommend_offers(discounts, as_of), discounts, as_of
    )


def card_return_propensity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CAMPAIGN_START,
    folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each card holder uses a discount again within two weeks.

    If `folder` is given, the predictions are written there together with the method that produced them.
    """
    predictions = propensity.predict_return_propensity(
        Tables(spark, data_dir).discounts, as_of
    )
    return (
        write_table(predictions, f"{folder}/propensity") if folder else predictions
    ).drop("fitted_by")


def missing_mechanic_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each promotion code's mechanic from its discounts and return it alongside the dictionary's."""
    tables = Tables(spark, data_dir)
    return mechanics.infer_mechanics(tables.discounts, tables.dictionary)


def promo_net_incremental_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental sales and margin, net of cannibalisation, stockpiling and basket effects."""
    tables = Tables(spark, data_dir)
    return incrementality.net_incremental_effect(
        tables.lines, tables.discounts, tables.journal
    )
