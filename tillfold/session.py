"""SparkSession setup tuned for these jobs. The settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    # Large joins have no hints: AQE uses runtime statistics to broadcast small tables, pick a shuffled hash join
    # when partitions fit in memory, and split skewed partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge session windows before the shuffle to reduce skew from high-volume cards.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(
    app_name: str = "tillfold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` and the cluster configuration override `RECOMMENDED_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
