"""Validate and profile delivered files before they are loaded."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.numbers import sum_if
from tillfold.functions.xml import count_xml_attributes, parse_xml_records
from tillfold.operators.joins import join_null_safe
from tillfold.operators.partitioning import limit_arrow_batch_size, spread
from tillfold.sinks.scratch import materialize
from tillfold.sources.layouts import PURCHASE_TAG


def _union_feed_files(feeds: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        files.withColumn("feed", F.lit(feed_name)) for feed_name, files in feeds.items()
    ]
    all_files = reduce(DataFrame.unionByName, labelled_dfs)
    limit_arrow_batch_size(all_files.sparkSession)
    return spread(all_files)


def check_deliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each feed file as empty, malformed or ok, and identify the earlier file it duplicates, if any.

    Files are compared by SHA-256 digest, so their content is read once and never used as a join or grouping key.
    """
    files = _union_feed_files(feeds).select(
        "feed",
        "file_id",
        "received_at",
        F.octet_length("xml_text").cast("long").alias("size_bytes"),
        F.sha2("xml_text", 256).alias("digest"),
        parse_xml_records("xml_text", PURCHASE_TAG).alias("xml"),
    )
    status = F.when(F.col("size_bytes") == 0, "empty").when(
        F.col("xml.error").isNotNull(), "malformed"
    )
    validation_cols = {
        "status": status.otherwise("ok"),
        "purchases": F.array_size("xml.records").cast("long"),
    }
    checked_files = materialize(
        files.withColumns(validation_cols).drop("xml"), "deliveries"
    )
    originals = (
        checked_files.filter(F.col("size_bytes") > 0)
        .groupBy("feed", "digest")
        .agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("original"))
    )
    duplicate_of = F.nullif("original", "file_id").alias("repeat_of")
    return join_null_safe(checked_files, originals, ("digest", "feed"), "left").select(
        "feed", "file_id", "size_bytes", "status", "purchases", duplicate_of
    )


def profile_attributes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each attribute in the purchases of well-formed files: occurrences, file count and first-seen time.

    The readers keep only declared attributes, so use this to detect schema drift.
    """
    counts = _union_feed_files(feeds).select(
        "feed",
        "file_id",
        "received_at",
        F.inline(count_xml_attributes("xml_text", PURCHASE_TAG)),
    )
    return counts.groupBy("feed", "element", "attribute").agg(
        F.sum("occurrences").alias("occurrences"),
        sum_if("is_empty", "occurrences").alias("empty_values"),
        F.count_distinct("file_id").alias("files"),
        F.min("received_at").alias("first_received"),
    )
