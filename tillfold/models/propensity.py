"""Predict which card holders will use a discount again soon, so that coupons can target the rest."""

import logging
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.analytics.loyalty import get_card_visits
from tillfold.sinks.scratch import materialize

log = logging.getLogger(__name__)


def predict_return_propensity(
    discounts: DataFrame, as_of: date, horizon_days: int = 14, min_examples: int = 1
) -> DataFrame:
    """Return each card's `probability` of a visit within `horizon_days` from `as_of`, and whether it `returned`.

    A logistic regression is trained on a snapshot taken one horizon earlier, so all its labels are known by
    `as_of`. If either class has fewer than `min_examples` cards, the prediction falls back to each card's
    historical visit rate. `fitted_by` records the method used: "logistic_regression" or "visit_rate".
    """
    visits = materialize(get_card_visits(discounts), "visits")
    history = visits.filter(F.col("day") < as_of)
    train_df = materialize(
        _build_card_features(
            history, as_of - timedelta(days=horizon_days), horizon_days
        ),
        "cards",
    )
    scoring_df = _build_card_features(visits, as_of, horizon_days)
    if min(
        train_df.agg(F.count_if("returned"), F.count_if(~F.col("returned"))).first()
    ) < max(min_examples, 1):
        log.warning(
            "Too few cards have a known outcome by %s, so each card's visit rate is used",
            as_of,
        )
        method = "visit_rate"
        scored = scoring_df.withColumn(
            "probability", -F.expm1(-horizon_days * F.col("visits_per_day"))
        )
    else:
        method = "logistic_regression"
        feature_cols = [
            F.log("visits_per_day"),
            F.log("days_since_last"),
            F.log1p("recent_visits"),
        ]
        features = array_to_vector(F.array(*feature_cols))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-2, tol=1e-3, predictionCol="probability"
        )
        model = regression.fit(
            train_df.withColumns(
                {"features": features, "label": F.col("returned").cast("double")}
            )
        )
        scored = model.transform(scoring_df.withColumn("features", features))
    scored = scored.withColumn("fitted_by", F.lit(method))
    return scored.select(
        "card_number",
        "visits",
        "days_since_last",
        "returned",
        "probability",
        "fitted_by",
    )


def _build_card_features(
    visits: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build each card's features from visits before `as_of`, labelled by whether it returned within the horizon."""
    days_ago = F.datediff(F.lit(as_of), "day")
    # Unlike a count, a rate is comparable between the training and scoring dates, whose histories differ in length.
    days_of_history = visits.agg(F.max(days_ago)).scalar()
    return (
        visits.groupBy("card_number")
        .agg(
            F.count_if(days_ago > 0).alias("visits"),
            F.count_if(days_ago.between(1, horizon_days)).alias("recent_visits"),
            F.min(F.when(days_ago > 0, days_ago)).alias("days_since_last"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(F.col("visits") > 0)
        .withColumn("visits_per_day", F.col("visits") / days_of_history)
    )
