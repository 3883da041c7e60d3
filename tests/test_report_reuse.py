"""The report reuses computed results instead of rescanning materialized tables."""

import pytest

from tests.support import dictionary, discounts, lines, values
from tillfold.jobs.reports import report_from_rows
from tillfold.report.summaries import product_summary
from tillfold.sources.feeds import read_discounts
from tillfold.sources.large_files import LargeFiles


def test_blocks_and_nested_purchases_are_counted_during_materialization(
    spark, tmp_path, monkeypatch
):
    purchase = '<purchase shop="7"><discount quantity="1"/></purchase>'
    (tmp_path / "one.xml").write_text(f"<a>{purchase * 5}</a>")
    for action in ("count", "isEmpty"):
        monkeypatch.setattr(
            type(spark.range(0)),
            action,
            lambda _: pytest.fail("A stored table was read again"),
        )
    assert (
        values(read_discounts(LargeFiles(spark, str(tmp_path), 50)).accepted, "shop")
        == [(7,)] * 5
    )


def test_split_read_rejects_empty_file(spark, tmp_path):
    (tmp_path / "empty.xml").touch()
    result = read_discounts(LargeFiles(spark, str(tmp_path)))
    assert values(result.rejected, "file_name", "reason") == [
        ("empty.xml", "no element found")
    ]
