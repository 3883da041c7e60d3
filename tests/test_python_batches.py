"""Readers send text to Python in small Arrow batches, so worker memory does not grow with partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import feed, settings
from tillfold.operators.partitioning import ARROW_BATCH_SETTING
from tillfold.sources.feeds import read_discounts, read_receipt_lines
from tillfold.sources.inspection import profile_attributes


@pytest.fixture(autouse=True)
def no_chosen_size(spark):
    with settings({ARROW_BATCH_SETTING: "1"}):
        spark.conf.unset(ARROW_BATCH_SETTING)
        yield


def measure_max_batch_mb(spark):
    """Return the largest batch, in MB, that a Python worker receives from a partition of 32 one-megabyte strings."""

    @F.arrow_udf("long")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    texts_df = spark.range(32, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {2**20}) AS text"
    )
    return max(
        row_count
        for (row_count,) in texts_df.select(count_batch_rows("text")).collect()
    )


@pytest.mark.parametrize("read", [read_receipt_lines, read_discounts])
def test_feeds_are_parsed_in_small_batches(spark, read):
    read(feed("<purchase/>"))
    assert measure_max_batch_mb(spark) <= 9


def test_configured_batch_size_is_not_overridden(spark):
    spark.conf.set(ARROW_BATCH_SETTING, 2**26)
    read_discounts(feed("<purchase/>"))
    assert measure_max_batch_mb(spark) == 32


def test_attributes_are_profiled_in_small_batches(spark):
    assert profile_attributes({"receipts": feed('<purchase shop="1"/>')}).count() == 1
    assert measure_max_batch_mb(spark) <= 9
