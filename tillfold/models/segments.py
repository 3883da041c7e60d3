"""Shop segmentation by basket size, basket value and discount usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.numbers import count_distinct_keys, sum_money, ratio
from tillfold.sinks.scratch import materialize

_FEATURE_COLUMNS = ("lines_per_receipt", "sales_per_receipt", "discounted_share")
_MAX_RESTARTS = 10
# Stop restarting once a clustering leaves at most this fraction of the variance unexplained.
_GOOD_FIT_THRESHOLD = 0.45


def shop_segments(lines: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each shop's features and k-means `segment`. Segments are numbered from 0 by their smallest shop ID."""
    shops = materialize(_build_shop_features(lines), "shops")
    stat_exprs = [
        F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS
    ]
    shop_count, distinct_points, *stats = shops.agg(
        F.count("*"), count_distinct_keys(*_FEATURE_COLUMNS), *stat_exprs
    ).first()
    if distinct_points <= num_segments:
        clustered = shops.withColumn("cluster", F.array(*_FEATURE_COLUMNS))
    else:
        z_scores = [
            (F.col(name) - mean) / stddev
            for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
            if stddev
        ]
        points = shops.withColumn("features", array_to_vector(F.array(*z_scores)))
        clustered = _fit_k_means(
            points, num_segments, variance=shop_count * len(z_scores)
        )

    # One row per segment, so the unpartitioned window and the broadcast are cheap.
    first_shops = clustered.groupBy("cluster").agg(F.min("shop").alias("first_shop"))
    segment_ids = first_shops.withColumn(
        "segment", F.row_number().over(Window.orderBy("first_shop")) - 1
    )
    return clustered.join(F.broadcast(segment_ids), "cluster").select(
        "shop", *_FEATURE_COLUMNS, "segment"
    )


def _build_shop_features(lines: DataFrame) -> DataFrame:
    line_count = F.count("*")
    receipt_count = count_distinct_keys(*RECEIPT_KEY)
    return (
        lines.filter(F.col("shop").isNotNull())
        .groupBy("shop")
        .agg(
            ratio(line_count, receipt_count).alias("lines_per_receipt"),
            ratio(sum_money("line_amount"), receipt_count).alias("sales_per_receipt"),
            ratio(F.count_if(F.col("line_discount") > 0), line_count).alias(
                "discounted_share"
            ),
        )
    )


def _fit_k_means(points: DataFrame, k: int, variance: float) -> DataFrame:
    """Assign each point a `cluster`, using the first seed that fits well enough, or else the best one tried."""
    fits = []
    for seed in range(_MAX_RESTARTS):
        model = KMeans(k=k, seed=seed, tol=0, maxIter=100, predictionCol="cluster").fit(
            points
        )
        loss = (
            k - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost / variance,
        )
        fits.append((loss, seed, model))
        if loss <= (0, _GOOD_FIT_THRESHOLD):
            break
    return min(fits)[-1].transform(points)
