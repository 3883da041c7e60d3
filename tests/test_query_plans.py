"""Test physical plan properties that do not affect query results but matter at scale."""

import re
from datetime import date

import pytest

from tests.support import get_executed_plan, settings
from tillfold.audits.discounts import lost_discounts
from tillfold.catalog import get_package_queries
from tillfold.domain import LINE_KEY
from tillfold.functions.dates import is_on_days
from tillfold.models.incrementality import _cross_department_spend
from tillfold.operators.joins import join_null_safe
from tillfold.plans.calendar import project_items
from tillfold.report import queries
from tillfold.report.enrichment import align_discounts
from tillfold.sinks.scratch import materialize
from tillfold.sources.feeds import read_receipt_lines
from tillfold.sources.tables import Tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# These queries materialize a table or iterate before returning, so their final plan omits most of the work.
EAGER_QUERY_NAMES = {
    "goods_basket_rank",
    "frequent_baskets",
    "product_identity_groups",
    "product_name_near_duplicates",
}
LAZY_QUERIES = {
    name: query
    for package in ("plans", "audits", "analytics")
    for name, query in get_package_queries(package).items()
    if name not in EAGER_QUERY_NAMES
}


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_queries_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, awkward_dir, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_executed_plan(LAZY_QUERIES[name](spark, awkward_dir)),
    )


def test_skewed_partition_is_split_when_joining_aggregate_to_source(spark):
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(NO_BROADCAST_CONF | small_partitions_conf):
        skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
            "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS n"
        )
        joined_df = join_null_safe(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_promo_summary_prunes_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(queries.promo_summary(spark, awkward_dir))
    assert not re.search("unit_price|bar_code|card_number|product_name|remark", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(queries.shop_day_totals(spark, awkward_dir)),
    )


def test_xml_is_split_and_parsed_once_when_result_is_filtered(tables):
    plan = get_executed_plan(
        read_receipt_lines(tables.receipt_files).accepted.filter("shop > 1")
    )
    assert (plan.count("regexp_extract_all"), plan.count("ArrowEvalPython")) == (1, 1)


def test_multi_file_xml_table_is_scanned_once_without_shuffle(tables):
    plan = get_executed_plan(
        read_receipt_lines(
            materialize(tables.receipt_files.repartition(8), "test")
        ).accepted
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_day_filter_is_pushed_down_to_sale_time_scan(tables):
    filtered_df = align_discounts(tables.discounts).filter(
        is_on_days("oper_day", [date(2025, 3, 1), date(2025, 3, 5)])
    )
    assert "GreaterThanOrEqual(sale_time" in get_executed_plan(filtered_df)


def test_project_filter_is_pushed_down_to_every_scan(tables):
    plan = get_executed_plan(project_items(tables.journal, "P1"))
    assert plan.count("EqualTo(project_id,P1)") == plan.count("FileScan")


def test_lost_discounts_reuses_line_key_exchange(tables):
    with settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert "ReusedExchange" in get_executed_plan(
            lost_discounts(tables.lines, tables.discounts)
        )


def test_cross_department_spend_uses_two_shuffles_and_no_join(tables):
    discounts_df = align_discounts(tables.discounts).filter("promo_code IS NOT NULL")
    with settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(
            _cross_department_spend(
                tables.lines,
                discounts_df.selectExpr(*LINE_KEY, "promo_code AS journal_id"),
            )
        )
    assert (plan.count("Exchange"), plan.count("Join")) == (2, 0)
