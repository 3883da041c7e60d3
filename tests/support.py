"""Building small tables, and comparing results with DuckDB and with each other."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillfold.sources import schemas
from tillfold.sources.tables import TABLE_NAMES


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(ddl: str, rows: Iterable[Mapping | tuple], **defaults) -> pa.Table:
    """Rows, as tuples or as mappings over `defaults`, with decimals and dates written as numbers and text."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    named = [
        {
            **defaults,
            **(row if isinstance(row, Mapping) else dict(zip(schema.names, row))),
        }
        for row in rows
    ]
    typed = [
        {field.name: _coerce_value(row.get(field.name), field.type) for field in schema}
        for row in named
    ]
    return pa.Table.from_pylist(typed, schema)


def table(ddl: str, rows: Iterable[Mapping | tuple], **defaults) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(ddl, rows, **defaults), StructType.fromDDL(ddl)
    )


LINE_KEY_DEFAULTS = {
    "shop": 1,
    "till": 1,
    "shift": 1,
    "receipt_no": 1,
    "line_no": 1,
    "goods_code": 100,
}
LINE_DEFAULTS = {
    **LINE_KEY_DEFAULTS,
    "oper_day": "2025-03-03",
    "line_qty": 1,
    "loaded_at": "2025-03-04 03:00",
}
DISCOUNT_DEFAULTS = {
    **LINE_KEY_DEFAULTS,
    "sale_time": "2025-03-03 12:00",
    "loaded_at": "2025-03-04 03:00",
}


def lines(*rows: Mapping) -> DataFrame:
    return table(schemas.RECEIPT_LINES, rows, **LINE_DEFAULTS)


def discounts(*rows: Mapping) -> DataFrame:
    return table(schemas.LINE_DISCOUNTS, rows, **DISCOUNT_DEFAULTS)


def dictionary(*rows: tuple) -> DataFrame:
    return table(schemas.PROMO_DICTIONARY, rows)


def journal(*rows: Mapping) -> DataFrame:
    return table(
        schemas.PROMO_JOURNAL, rows, project_id="P", journal_id="J", recid=1, recid16=1
    )


def feed(*texts: str) -> DataFrame:
    """Files numbered from 1 that arrive in the given order."""
    start = datetime(2025, 4, 15)
    files = [
        (no, f"{no}.xml", start + timedelta(minutes=no), text)
        for no, text in enumerate(texts, 1)
    ]
    return table(schemas.FEED_FILES, files)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, as sorted tuples with nulls last."""
    selected = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(changes: Mapping[str, str]) -> Iterator[None]:
    """Change settings of the session for a while."""
    conf = SparkSession.active().conf
    earlier = {key: conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in earlier.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


@contextmanager
def stopping(owner: object, name: str, calls: int = 0) -> Iterator[None]:
    """Expect the code within to be stopped as it calls a function or method, after so many `calls` have passed."""
    allowed = iter(range(calls))
    original = getattr(owner, name)

    def pass_or_stop(*arguments, **options):
        if next(allowed, None) is None:
            raise InterruptedError
        return original(*arguments, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, name, pass_or_stop)
        yield


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and rows in any order. Doubles may differ by floating-point noise."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    doubles = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact = [name for name in actual.column_names if name not in doubles]
    found, wanted = (
        Counter(zip(*rows.select(exact).to_pydict().values()))
        for rows in (actual, expected)
    )
    assert (found - wanted, wanted - found) == ({}, {})

    order = [(name, "ascending") for name in exact + doubles]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in doubles:
        for place, (one, other) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            close = (
                one == other
                or None not in (one, other)
                and math.isclose(one, other, abs_tol=1e-9)
            )
            assert (
                close
            ), f"{name} should be {other} in {actual.slice(place, 1).to_pylist()}"
