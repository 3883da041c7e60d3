"""Numeric parsing, aggregation and division helpers that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillfold.domain import MONEY, MONEY_TOTAL, QUANTITY, QUANTITY_TOTAL
from tillfold.functions import ColumnOrName, as_column


def _parse_decimal(text: ColumnOrName, decimal_type: DecimalType) -> Column:
    text = as_column(text)
    # Rescaling a value such as 1e-999999999 would stall the task. The cheap `contains` check lets most values skip the regex.
    has_extreme_exponent = text.contains("-") & text.rlike(r"[eE]-\d{4}")
    return F.when(~has_extreme_exponent, text).try_cast(decimal_type)


def parse_money(text: ColumnOrName) -> Column:
    """Parse a string as `MONEY`, rounding half up. Return null on overflow or invalid input such as '' or '1,5'."""
    return _parse_decimal(text, MONEY)


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a string as `QUANTITY`, rounding half up. Return null on overflow or invalid input such as '' or '1,5'."""
    return _parse_decimal(text, QUANTITY)


def parse_id(text: ColumnOrName) -> Column:
    """Parse a string as an integer ID: '007' becomes 7 and '12.0' becomes 12, while '12.5' and 'SET-A' become null."""
    text = as_column(text)
    decimal_value = _parse_decimal(text, DecimalType(38, 19))
    long_value = F.when(~text.contains("."), text).try_cast("long")
    return F.coalesce(
        long_value, F.when(decimal_value % 1 == 0, decimal_value.try_cast("long"))
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds. Null becomes `lower_bound`."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum the values of rows that match the condition, returning 0 if the group has none."""
    return coalesce_zero(F.sum(F.when(as_column(condition), as_column(value))))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts, returning 0 if the group has no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def sum_quantity(quantity: ColumnOrName) -> Column:
    """Sum quantities, returning 0 if the group has no non-null values."""
    return coalesce_zero(F.sum(quantity)).cast(QUANTITY_TOTAL)


def count_distinct_keys(*columns: ColumnOrName) -> Column:
    """Count distinct combinations of the columns, including those that contain nulls."""
    return F.count_distinct(F.struct(*columns))


def key_hash(*columns: ColumnOrName, seed: int = 0) -> Column:
    """Compute a 64-bit key hash. Unlike `xxhash64`, which skips nulls, it distinguishes (1, null) from (null, 1)."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_null(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(as_column(denominator) > 0, ratio(numerator, denominator))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 if the denominator is null or not positive (e.g. when refunds exceed sales)."""
    return ratio_or_null(numerator, denominator).otherwise(0.0)


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round to `decimals` places with ties to even (banker's rounding): 0.125 becomes 0.12.

    Values within floating-point error of a tie are treated as ties, so the summation order of a mean cannot
    change the rounding direction.
    """
    scale = 10**decimals
    return F.rint(F.round(as_column(value) * scale, 9)) / scale
