"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import table
from tillfold.functions import dates, numbers
from tillfold.functions.predicates import null_safe_not_in


def assert_maps(column_fn, data_type, expected):
    df = table(f"place int, value {data_type}", enumerate(expected))
    results = [
        result for _, result in sorted(df.select("place", column_fn("value")).collect())
    ]
    assert dict(zip(expected, results)) == expected


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_id():
    valid = {
        "007": 7,
        "12.0": 12,
        " 12 ": 12,
        "-3": -3,
        "+4.": 4,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "",
        " ",
        "1,5",
        "12.5",
        "SET-A",
        "NaN",
        "1e-999999999",
        "1e999999999",
        str(2**63),
        None,
    ]
    assert_maps(numbers.parse_id, "string", valid | dict.fromkeys(invalid))


def test_money_and_quantities_round_half_up():
    money = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "\t.5": Decimal("0.50"),
        "9" * 17: None,
        "1,5": None,
    }
    assert_maps(numbers.parse_money, "string", money)
    assert_maps(
        numbers.parse_quantity, "string", {"0.0005": Decimal("0.001"), "": None}
    )


def test_round_half_even_tolerates_floating_point_error():
    assert_maps(
        numbers.round_half_even,
        "double",
        {0.125: 0.12, 0.12500000000000003: 0.12, 0.375: 0.38, 0.1251: 0.13},
    )


def test_parse_day_ignores_time_and_offset():
    valid = dict.fromkeys(
        ["2025-04-14", "2025-04-14+03:00", "2025-04-14T23:59:59-11:00"],
        date(2025, 4, 14),
    )
    invalid = ["2025-02-30", "2025-4-14", " 2025-04-14", "14.04.2025", "2025", "", None]
    assert_maps(dates.parse_day, "string", valid | dict.fromkeys(invalid))


def test_weeks_start_on_monday():
    assert_maps(
        dates.week_start,
        "date",
        {"2025-03-09": date(2025, 3, 3), "2025-03-10": date(2025, 3, 10), None: None},
    )


def test_wall_clock_time_is_unaffected_by_dst():
    dst_gap_time = "2025-03-09 02:30:00.000001"
    assert_maps(
        dates.hour_start, "timestamp_ntz", {dst_gap_time: datetime(2025, 3, 9, 2)}
    )
    assert_maps(
        lambda time: F.unix_micros(dates.to_utc_instant(time)),
        "timestamp_ntz",
        {dst_gap_time: 1741487400000001},
    )


def test_is_on_days_can_match_null_dates():
    days = [date(2025, 3, 1), date(2025, 3, 3), None]
    assert_maps(
        lambda day: dates.is_on_days(day, days),
        "date",
        {"2025-03-01": True, "2025-03-02": False, None: True},
    )


def test_null_safe_not_in_keeps_nulls():
    assert_maps(
        lambda code: null_safe_not_in(code, ["ROUND"]),
        "string",
        {"ROUND": False, "round": True, None: True},
    )
    assert_maps(
        lambda code: null_safe_not_in(code, []), "string", {"ROUND": True, None: True}
    )
