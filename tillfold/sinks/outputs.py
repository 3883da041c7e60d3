"""Writers for run outputs. Table writers return the written table, so downstream steps read it from storage."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillfold.sources.exports import CSV_DIALECT

T = TypeVar("T")

MAX_SPREADSHEET_ROWS = 1_048_576


class WriteMetrics:
    """Metrics observed during a write, without an extra scan: the `rows` count and the given aggregates.

    Attach it after the last shuffle, so that retried tasks are not double counted. Reading a metric blocks until
    the write completes.
    """

    def __init__(self, **aggregates: Column):
        self._counts = {"rows": F.count("*"), **aggregates}
        self._observation = Observation()

    def on(self, rows: DataFrame) -> DataFrame:
        """Return `rows` with the observation attached. Metrics are collected on the first write."""
        return rows.observe(
            self._observation,
            *[expr.alias(name) for name, expr in self._counts.items()],
        )

    def __getitem__(self, name: str) -> int:
        return self._observation.get[name]


def save(
    rows: DataFrame,
    path: str,
    split_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    keep_other_splits: bool = False,
    meter: WriteMetrics | None = None,
    clustered: bool = False,
    compression: str | None = None,
) -> None:
    """Write Parquet, overwriting the table or, with `keep_other_splits`, only the partitions present in `rows`.

    `split_by` lists the partition columns. Rows are first rebalanced on them, which coalesces small partitions,
    splits skewed ones, and stops each task from writing a small file to every partition. Set `clustered` to skip
    this shuffle when the rows are already clustered by those columns, as metric lines are by shop.
    """
    output = rows.hint("rebalance", *split_by) if split_by and not clustered else rows
    if meter:
        output = meter.on(output)
    if sort_by:
        output = output.sortWithinPartitions(*split_by, *sort_by)
    writer = output.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_splits else "static"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=list(split_by), compression=compression
    )


def write_table(rows: DataFrame, path: str, **layout) -> DataFrame:
    """Write the rows, passing the `layout` options to `save`, and read the full table back."""
    save(rows, path, **layout)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def save_csv(
    rows: DataFrame,
    path: str,
    max_rows: int = MAX_SPREADSHEET_ROWS,
    byte_order_mark: bool = False,
    split_by: Sequence[str] = (),
    quote_all: bool = True,
) -> None:
    """Write UTF-8 CSV files that open in spreadsheets and round-trip through `sources.exports`.

    Each file has at most `max_rows` rows, including its header. Arrays are serialized as JSON. Some spreadsheets
    need a `byte_order_mark` to detect UTF-8, in which case the first column name must not require quoting.
    Without `quote_all`, values are quoted only when necessary, as in spreadsheet exports.
    """
    headers = list(rows.columns)
    if byte_order_mark:
        if set(headers[0]) & set(',"\r\n'):
            raise ValueError(
                f"A byte order mark cannot precede {headers[0]!r}, which needs quotes"
            )
        headers[0] = "\N{BYTE ORDER MARK}" + headers[0]
    renamed = rows.toDF(*[f"_{index}" for index in range(len(headers))])
    output_cols = [
        F.to_json(name) if dtype.startswith("array") else name
        for name, dtype in renamed.dtypes
    ]
    # Without quotes, an empty value in a single-column file would be a blank line, which readers skip.
    force_quotes = (
        quote_all or len(headers) - len(split_by) == 1
    ) and not byte_order_mark
    options = {
        **CSV_DIALECT,
        "quoteAll": force_quotes,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    writer = (
        renamed.select(output_cols).toDF(*headers).write.partitionBy(list(split_by))
    )
    writer.options(**options, maxRecordsPerFile=max_rows - 1).csv(
        path, mode="overwrite"
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps as concurrent Spark jobs, so that small jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to `<folder>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(write_table, rows, f"{folder}/{name}")
        for name, rows in tables.items()
    }
    return run_concurrently(spark, writes)


def write_by_shop(rows: DataFrame, folder: str, clustered: bool = False) -> DataFrame:
    """Overwrite the table in `<folder>/by_shop`, partitioned by `shop` to allow partition pruning.

    Rows that are already `clustered` by shop are not shuffled; see `save`.
    """
    return write_table(
        rows, f"{folder}/by_shop", split_by=["shop"], clustered=clustered
    )


def publish_shops(rows: DataFrame, folder: str, clustered: bool = False) -> DataFrame:
    """Overwrite only the shop partitions present in `rows`, creating the table if needed.

    Partitions are swapped in only after all of them are written. Rerun an interrupted publish to recover.
    Rows that are already `clustered` by shop are not shuffled; see `save`.
    """
    return write_table(
        rows,
        f"{folder}/by_shop",
        split_by=["shop"],
        keep_other_splits=True,
        clustered=clustered,
    )


def read_shop(spark: SparkSession, folder: str, shop: int) -> DataFrame:
    """Read one shop's partition from a table written by `write_by_shop` or `publish_shops`."""
    return spark.read.parquet(f"{folder}/by_shop/shop={shop:d}").withColumn(
        "shop", F.lit(shop).cast("long")
    )
