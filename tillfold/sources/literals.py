"""Small DataFrames built from literals. Unlike `createDataFrame`, these helpers start no Python workers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet().limit(0)


def create_single_column_df(
    spark: SparkSession, column_ddl: str, values: Sequence
) -> DataFrame:
    """Create a single-column DataFrame with one row per value. `column_ddl` has the form "name type"."""
    name, data_type = column_ddl.split()
    values_array = F.lit(list(values)).cast(f"array<{data_type}>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(values_array).alias(name)
    )
