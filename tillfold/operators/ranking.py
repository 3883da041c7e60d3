"""Top-k and running totals that avoid moving a whole table, or a large group, into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions import ColumnOrName
from tillfold.functions.numbers import coalesce_zero
from tillfold.sinks.scratch import materialize


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a leading 1-based `rank` column.

    Each task keeps its local top `k`, so only those rows are merged and ranked.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, with a 1-based `rank` column.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by `order`."""
    return top_k_per_group(df, keys, order, 1).drop("rank")


def with_running_totals(
    df: DataFrame, order: Sequence[ColumnOrName], totals: Mapping[str, Column]
) -> DataFrame:
    """For each of `totals`, add its running total by `order` as `<name>` and its grand total as `final_<name>`.

    The running total of `lit(1)` gives row numbers. Rows are range-partitioned and summed in parallel, then
    each partition is offset by the totals of the preceding ones. `order` must not have ties.
    """
    # Range boundaries come from sampling, so materialize the partitioning before two branches read it.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    partition_sums = partitioned.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offsets = partition_sums.select(
        "_range",
        *[F.sum(name).over(offset_window).alias(f"_before_{name}") for name in totals],
        *[
            F.sum(name).over(Window.partitionBy()).alias(f"final_{name}")
            for name in totals
        ],
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: coalesce_zero(f"_before_{name}")
        + coalesce_zero(F.sum(value).over(running_window))
        for name, value in totals.items()
    }
    # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
    result = partitioned.join(F.broadcast(offsets), "_range").withColumns(
        running_totals
    )
    return result.drop("_range", *[f"_before_{name}" for name in totals])
