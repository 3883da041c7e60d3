"""Infer a promotion's mechanic from its discount patterns, to fill in and validate the dictionary.

The classifier is naive Bayes over a few categorical features of each code. Because it is count-based, a code's
own label can be subtracted out, so every prediction for a labelled code is leave-one-out without refitting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.numbers import ratio, sum_if
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.sinks.scratch import materialize

_SMOOTHING = 0.1
# Approximate cardinality of a feature, used in the denominator of the additive smoothing.
_VALUES_PER_FEATURE = 5


def _feature_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that turn a code's discounts into low-cardinality features."""
    units = F.abs("promo_qty")
    cents_per_unit = F.round(ratio(F.abs("discount_amount"), units) * 100)

    def bucketize_share(condition: Column) -> Column:
        return F.floor(3 * F.avg(condition.cast("int")))

    return {
        "advert_type": F.mode("advert_type", deterministic=True),
        "discount_type": F.mode("advert_act_discount_type", deterministic=True),
        "whole_receipt": bucketize_share(F.col("is_discount_purchase") == "true"),
        "with_card": bucketize_share(F.col("card_number").isNotNull()),
        "several_units": bucketize_share(units >= 2),
        "even_amounts": bucketize_share(cents_per_unit % 100 == 0),
    }


def infer_mechanics(discounts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each used code's `known_mechanic` (its most frequent in the dictionary) and `predicted_mechanic`."""
    features = _feature_aggregates()
    code_features = (
        discounts.filter(F.col("promo_code").isNotNull())
        .groupBy("promo_code")
        .agg(
            F.count("*").alias("discount_rows"),
            F.array(
                *[
                    F.concat_ws("=", F.lit(name), value)
                    for name, value in features.items()
                ]
            ).alias("traits"),
        )
    )
    codes = materialize(
        join_null_safe(
            code_features, _known_mechanics(dictionary), ["promo_code"], "left"
        ),
        "codes",
    )

    # Append a null feature to every code: its count is the number of codes per mechanic, which gives the prior.
    exploded = codes.withColumn(
        "trait", F.explode(F.array_append("traits", F.lit(None).cast("string")))
    )
    labelled = exploded.filter(F.col("known_mechanic").isNotNull())
    counts = labelled.groupBy(
        "trait", F.col("known_mechanic").alias("mechanic")
    ).count()
    leave_one_out_count = F.col("count") - F.col("mechanic").eqNullSafe(
        F.col("known_mechanic")
    ).cast("int")
    candidates = (
        join_null_safe(exploded, counts, ["trait"])
        .groupBy("promo_code", "mechanic")
        .agg(
            sum_if(F.col("trait").isNull(), leave_one_out_count).alias("examples"),
            sum_if(
                F.col("trait").isNotNull(), F.log1p(leave_one_out_count / _SMOOTHING)
            ).alias("evidence"),
        )
        .filter(F.col("examples") > 0)
    )
    normaliser = len(features) * F.log(
        F.col("examples") + _SMOOTHING * _VALUES_PER_FEATURE
    )
    neg_log_posterior = F.round(normaliser - F.log("examples") - F.col("evidence"), 9)
    predictions = candidates.groupBy("promo_code").agg(
        F.min_by("mechanic", F.struct(neg_log_posterior, "mechanic")).alias(
            "predicted_mechanic"
        )
    )
    return join_null_safe(codes.drop("traits"), predictions, ["promo_code"], "left")


def _known_mechanics(dictionary: DataFrame) -> DataFrame:
    counts = (
        dictionary.filter(all_not_null("promo_code", "mechanic"))
        .groupBy("promo_code", "mechanic")
        .count()
    )
    most_frequent = F.min_by("mechanic", F.struct(-F.col("count"), "mechanic"))
    return counts.groupBy("promo_code").agg(most_frequent.alias("known_mechanic"))
