"""Column profiling and deterministic row sampling for wide exports."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillfold.functions.predicates import ascending
from tillfold.operators.ranking import top_k

# Sort by record ID from project down to placement; the remaining columns are tie-breakers.
JOURNAL_ORDER = (
    "recid",
    "recid16",
    "recid24",
    "recid32",
    "recid44",
    "project_id",
    "journal_id",
    "item_name",
    "placement",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's position, data type and count of non-null, non-NaN values in a single scan."""
    types = [data_type for _, data_type in df.dtypes]
    type_counts = Counter(types)
    # Rename columns by position so that the original names can contain dots, spaces or backticks.
    renamed_df = df.toDF(*[f"c{i}" for i in range(len(types))])
    count_exprs = [
        (
            f"count(nanvl({field.name}, NULL))"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else f"count({field.name})"
        )
        for field in renamed_df.schema
    ]
    counts = renamed_df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(count_exprs)}) AS filled"
    )

    def lookup_by_position(values: list) -> Column:
        return F.lit(values)[F.col("column_no")]

    return counts.select(
        "row_count", F.posexplode("filled").alias("column_no", "non_null")
    ).select(
        lookup_by_position(df.columns).alias("column_name"),
        "column_no",
        lookup_by_position(types).alias("data_type"),
        "non_null",
        "row_count",
        lookup_by_position([type_counts[data_type] for data_type in types]).alias(
            "columns_of_type"
        ),
    )


def head_sample(
    df: DataFrame,
    order_by: Sequence[str] = JOURNAL_ORDER,
    size: int = 5000,
    preview: int = 10,
) -> DataFrame:
    """Return the first `size` rows sorted by `order_by`.

    `sample_no` is the zero-based row number, and `in_preview` flags the first `preview` rows.
    """
    # Find the cutoff from the first sort column alone to avoid reading and sorting most of the wide rows.
    leading_keys = df.select(order_by[0]).dropna().orderBy(order_by[0]).limit(size)
    if leading_keys.count() == size:
        df = df.filter(
            F.col(order_by[0]) <= leading_keys.agg(F.max(order_by[0])).scalar()
        )
    sample_df = top_k(df, ascending(*order_by), size)
    return sample_df.select(
        (F.col("rank") - 1).alias("sample_no"),
        "*",
        (F.col("rank") <= preview).alias("in_preview"),
    ).drop("rank")
