"""Estimate each item's price elasticity of demand from daily units and the price paid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.numbers import sum_money, sum_quantity
from tillfold.functions.predicates import all_not_null


def price_elasticity(
    lines: DataFrame, min_days: int = 14, min_spread_percent: int = 5
) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(price) per item, over its days with sales.

    For the slope to be meaningful, an item needs at least `min_days` such days and a price spread of at least
    `min_spread_percent`. All regressions are fitted in a single aggregation.
    """
    daily_sales = (
        lines.filter(
            all_not_null("goods_code", "oper_day")
            & (F.col("line_qty") > 0)
            & (F.col("line_amount") > 0)
        )
        .groupBy("goods_code", "oper_day")
        .agg(
            sum_quantity("line_qty").alias("units"),
            sum_money("line_amount").alias("sales"),
        )
        # Integer division rounds the price half up exactly; a decimal quotient would be rounded twice.
        .withColumn("cents", F.expr("(sales * 200 + units) div (units * 2)"))
        .filter(F.col("cents") > 0)
    )
    regression_cols = (F.log("units"), F.log(F.col("cents") / 100))
    units_vary = F.min("units") < F.max("units")
    fits = daily_sales.groupBy("goods_code").agg(
        F.count("*").cast("int").alias("days"),
        _snap_to_zero(F.regr_slope(*regression_cols)).alias("elasticity"),
        _snap_to_zero(F.regr_intercept(*regression_cols)).alias("intercept"),
        F.when(units_vary, _snap_to_zero(F.regr_r2(*regression_cols))).alias(
            "r_squared"
        ),
        (F.max("cents") * 100 >= F.min("cents") * (100 + min_spread_percent)).alias(
            "prices_spread"
        ),
    )
    return fits.filter((F.col("days") >= min_days) & F.col("prices_spread")).drop(
        "prices_spread"
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)
