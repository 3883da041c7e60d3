"""Null-safe predicates and sort orders."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfold.functions import ColumnOrName, as_column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all the columns are non-null."""
    predicate = F.lit(True)
    for column in columns:
        predicate &= as_column(column).isNotNull()
    return predicate


def null_safe_not_in(column: ColumnOrName, values: Collection) -> Column:
    """Return true where the column is not in `values`. Unlike `~isin`, this is also true for nulls."""
    column = as_column(column)
    return column.isNull() | ~column.isin(list(values))


def ascending(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [as_column(column).asc_nulls_last() for column in columns]


def ascending_key(*columns: ColumnOrName) -> Column:
    """Build a struct sort key with the same ordering as `ascending`, for selecting a group's first row with `min_by`."""
    fields = []
    for index, column in enumerate(map(as_column, columns)):
        fields += [
            column.isNull().alias(f"missing_{index}"),
            column.alias(f"value_{index}"),
        ]
    return F.struct(*fields)
