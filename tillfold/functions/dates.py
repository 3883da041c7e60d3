"""Date and time helpers. Till timestamps are wall-clock time, so nothing here depends on the session time zone."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfold.functions import ColumnOrName, as_column

ISO_DATE_FORMAT = "yyyy-MM-dd"


def parse_day(text: ColumnOrName, day_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse the leading date in a string, ignoring any time or offset. Return null if it is invalid.

    `day_format` must contain `yyyy`, `MM` and `dd`, in any order and with any separators.
    """
    parts = re.split("(yyyy|MM|dd)", day_format)
    fields = parts[1::2]
    if sorted(fields) != ["MM", "dd", "yyyy"]:
        raise ValueError(
            f"The day format {day_format!r} must have yyyy, MM and dd once each"
        )
    pattern = "".join(
        rf"(\d{{{len(part)}}})" if part in fields else re.escape(part) for part in parts
    )
    date_str = F.regexp_substr(text, F.lit(f"^{pattern}"))
    if day_format != ISO_DATE_FORMAT:
        date_str = F.regexp_replace(
            date_str,
            pattern,
            "-".join(
                f"${fields.index(name) + 1}" for name in ISO_DATE_FORMAT.split("-")
            ),
        )
    return date_str.try_cast("date")


def parse_wall_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp as wall-clock time, ignoring its offset. Return null if it is invalid."""
    return as_column(text).try_cast("timestamp_ntz")


def wall_time_literal(value: date) -> Column:
    """Convert a datetime or date to a `timestamp_ntz` literal. A date maps to the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def extract_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def is_on_days(day: ColumnOrName, days: Collection[date | None]) -> Column:
    """Return true where `day` is in `days`. A None entry matches null dates."""
    day = as_column(day)
    non_null_days = [d for d in days if d]
    # The range filter is logically redundant, but it is pushed down to the scan even if `day` is cast from a timestamp.
    predicate = (
        day.between(min(non_null_days), max(non_null_days)) & day.isin(non_null_days)
        if non_null_days
        else F.lit(False)
    )
    return predicate | day.isNull() if None in days else predicate


def format_display_date(day: ColumnOrName) -> Column:
    """Format a date as dd-MM-yyyy for reports."""
    return F.date_format(day, "dd-MM-yyyy")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = extract_date(day)
    return F.date_sub(day, F.weekday(day))


def hour_start(wall_time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Unlike `date_trunc`, this is unaffected by daylight saving time."""
    return extract_date(wall_time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(wall_time)
    )


def to_utc_instant(wall_time: ColumnOrName) -> Column:
    """Interpret wall-clock time as UTC, since watermarks and time windows need instants on a continuous timeline."""
    since_epoch = as_column(wall_time) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def run_stamp(run_date: date) -> str:
    """Format the run date as dd_MM_yyyy for use as the output directory name."""
    return f"{run_date:%d_%m_%Y}"
