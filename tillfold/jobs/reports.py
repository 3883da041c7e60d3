"""The end-to-end promotion reports. Each run replaces the earlier one all or nothing; see `sinks.releases`."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillfold.domain import LINE_KEY
from tillfold.functions.dates import ISO_DATE_FORMAT, run_stamp
from tillfold.jobs.ingest import report_rejected_files
from tillfold.jobs.sheets import SheetOptions, export_sheets, export_shop_sheets
from tillfold.report import rankings, summaries
from tillfold.report.detail import (
    DETAIL_BY_CODE,
    DETAIL_BY_NAME,
    MISSING_LABELS,
    build_detail_report,
)
from tillfold.report.enrichment import (
    REPORTED_LINE_COLUMNS,
    attach_discounts,
    attach_promotions,
    filter_excluded_promotions,
    filter_promoted_rows,
    drop_promo_codes,
)
from tillfold.report.facts import Facts
from tillfold.report.placement import room_for_lines
from tillfold.report.rules import BY_CODE, BY_NAME, ReportRules
from tillfold.sinks.outputs import run_concurrently
from tillfold.sinks.releases import Draft
from tillfold.sinks.scratch import materialize
from tillfold.sources.exports import read_promo_dictionary
from tillfold.sources.feeds import (
    Feed,
    FeedReading,
    read_discounts,
    read_receipt_lines,
    read_strictly,
)
from tillfold.sources.large_files import LargeFiles
from tillfold.sources.layouts import DISCOUNTS, RECEIPTS
from tillfold.sources.salvage import with_recovered_lines

Steps = dict[str, Callable[[], object]]

_TABLE_TO_SHEET = {
    "detail": "detail",
    "promotions": "promo_summary",
    "products": "product_summary",
}


@dataclass(frozen=True)
class FeedOptions:
    """How a report reads its feeds.

    Attributes:
        day_format: How both feeds write their days.
        keep_extras: Whether undeclared attributes reach the saved rows, as `line_extras` and `discount_extras`.
        recover: Whether lines salvaged from damaged purchases count too. Saved rows mark them as `recovered`.
        strict: Whether damage refuses a whole receipt file, as it does a discount file. Nothing is then recovered.
    """

    day_format: str = ISO_DATE_FORMAT
    keep_extras: bool = False
    recover: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if self.recover and self.strict:
            raise ValueError(
                "Lines cannot be recovered from files that are refused whole"
            )


@dataclass(frozen=True)
class _Feeds:
    lines: DataFrame
    receipts: FeedReading
    discounts: FeedReading
    options: FeedOptions

    @property
    def rows(self) -> int:
        return self.receipts.accepted_rows + self.discounts.accepted_rows


def report_by_name(
    receipt_files: Feed,
    discount_files: Feed,
    dictionary: DataFrame,
    folder: str,
    run_date: date,
    rules: ReportRules = BY_NAME,
    labels: Mapping[str, str] = MISSING_LABELS,
    sheets: SheetOptions | None = None,
    options: FeedOptions = FeedOptions(),
    list_purchases: bool = False,
) -> dict[str, DataFrame]:
    """Release the main report in `<folder>/<dd_MM_yyyy>`, replacing that date's, and return its tables by name.

    It holds the metric lines `by_shop`, the `detail`, two summaries, three rankings, the XML that was set aside
    and, if lines are recovered, what they add as `recovered_sales`. `rules` names the excluded promotions, and
    `labels` words the detail's missing names. `list_purchases` adds `purchases`, which tells what became of each.
    Given `sheets`, the detail, the summaries, the rankings and each shop's lines are also written for spreadsheets.
    """
    spark = dictionary.sparkSession
    draft = Draft(spark, f"{folder}/{run_stamp(run_date)}")
    feeds = _parse_feeds(receipt_files, discount_files, options)
    line_columns = (*REPORTED_LINE_COLUMNS, *summaries.PURCHASE_KEY * list_purchases)
    joined = attach_promotions(
        feeds.lines, feeds.discounts.accepted, dictionary, rules, line_columns
    )
    with room_for_lines(spark, feeds.rows):
        facts = Facts.store(drop_promo_codes(joined), rules)

    extras = {}
    if options.recover:
        extras["recovered_sales"] = summaries.recovered_sales(facts.rows, rules)
    if list_purchases:
        extras["purchases"] = summaries.build_purchase_reconciliation(
            feeds.receipts.purchases, facts.rows
        )
    facts = replace(facts, rows=facts.rows.drop(*summaries.PURCHASE_KEY))
    return _publish_report_by_name(
        draft,
        facts,
        labels,
        sheets,
        _build_table_steps(draft, extras) | _build_feed_steps(draft, feeds),
    )


def report_from_single_files(
    spark: SparkSession,
    receipts: str,
    discounts: str,
    dictionary: str,
    folder: str,
    run_date: date,
    **settings,
) -> dict[str, DataFrame]:
    """`report_by_name`, with its other `settings`, from one XML file per feed and the dictionary's CSV file.

    The files may be of any size: many tasks share the reading of each. The table `purchases` is included.
    """
    names = materialize(
        read_promo_dictionary(spark, dictionary, large_bytes=0), "dictionary"
    )
    feeds = LargeFiles(spark, receipts), LargeFiles(spark, discounts)
    return report_by_name(
        *feeds, names, folder, run_date, list_purchases=True, **settings
    )


def report_from_rows(
    named: DataFrame,
    folder: str,
    rules: ReportRules = BY_NAME,
    labels: Mapping[str, str] = MISSING_LABELS,
    sheets: SheetOptions | None = None,
) -> dict[str, DataFrame]:
    """Release the tables of `report_by_name` in `folder` from rows of `attach_promotions`, such as an archive's."""
    draft = Draft(named.sparkSession, folder)
    facts = Facts.store(drop_promo_codes(named), rules)
    draft.rows_read["joined"] = facts.kept + facts.excluded
    return _publish_report_by_name(draft, facts, labels, sheets, {})


def report_by_code(
    receipt_files: Feed,
    discount_files: Feed,
    folder: str,
    rules: ReportRules = BY_CODE,
    only_promoted: bool = False,
    sheets: SheetOptions | None = None,
    options: FeedOptions = FeedOptions(),
) -> dict[str, DataFrame]:
    """Release the report that needs no dictionary, replacing the folder's, and return its tables by name.

    It holds the `joined` rows before any filter, the `detail`, four rankings, and the XML that was set
    aside. `rules` names the excluded codes. `only_promoted` leaves unpromoted rows out of the detail,
    though not out of its totals. Given `sheets`, the `detail` is also written for spreadsheets.
    """
    spark = receipt_files.sparkSession
    draft = Draft(spark, folder)
    feeds = _parse_feeds(receipt_files, discount_files, options)
    lines = feeds.lines.drop("purchase_no")
    discounts = feeds.discounts.accepted
    discount_columns = [
        column for column in feeds.discounts.accepted_columns if column not in LINE_KEY
    ]
    meter = Facts.meter(rules)
    with room_for_lines(spark, feeds.rows):
        joined = draft.write_table(
            "joined", meter.on(attach_discounts(lines, discounts, discount_columns))
        )
        if rules.count_lines_once:
            facts = Facts.store(
                attach_promotions(lines, discounts, None, rules, RECEIPTS.columns),
                rules,
            )
        else:
            facts = Facts.metered(
                filter_excluded_promotions(joined, rules), rules, meter
            )

    def write_detail() -> None:
        metrics = facts.metric_lines()
        shown = filter_promoted_rows(metrics, rules) if only_promoted else metrics
        detail = draft.write_table("detail", build_detail_report(shown, DETAIL_BY_CODE))
        if sheets:
            export_sheets(draft, {"detail": detail}, sheets)

    digests = _build_digest_steps(draft, facts, rankings.top_items_by_price_ratio)
    with room_for_lines(spark, facts.kept):
        run_concurrently(
            spark, {"detail": write_detail} | digests | _build_feed_steps(draft, feeds)
        )
    draft.commit()
    return draft.tables


def _parse_feeds(
    receipt_files: Feed, discount_files: Feed, options: FeedOptions
) -> _Feeds:
    of_receipts = RECEIPTS.adapted(options.day_format, options.keep_extras)
    of_discounts = DISCOUNTS.adapted(options.day_format, options.keep_extras)
    read_receipts = read_strictly if options.strict else read_receipt_lines
    steps = {
        "receipts": lambda: read_receipts(receipt_files, of_receipts)
        .numbered()
        .parsed_once(),
        "discounts": lambda: read_discounts(discount_files, of_discounts).parsed_once(),
    }
    receipts, discounts = run_concurrently(receipt_files.sparkSession, steps).values()
    lines = (
        with_recovered_lines(receipts, of_receipts)
        if options.recover
        else receipts.accepted
    )
    return _Feeds(lines, receipts, discounts, options)


def _publish_report_by_name(
    draft: Draft,
    facts: Facts,
    labels: Mapping[str, str],
    sheets: SheetOptions | None,
    other_steps: Steps,
) -> dict[str, DataFrame]:
    spark = facts.rows.sparkSession
    rules = facts.rules

    def write_lines() -> None:
        by_shop = draft.write_table(
            "by_shop", facts.metric_lines(), split_by=["shop"], clustered=True
        )
        # The metric lines have each article's totals already. But they show a missing key as 0, so they cannot
        # tell which rows belong to one line.
        products = summaries.product_summary(
            facts.rows if rules.count_lines_once else by_shop, rules
        )
        tables = {
            "detail": build_detail_report(by_shop, DETAIL_BY_NAME, labels),
            "product_summary": products,
        }
        run_concurrently(spark, _build_table_steps(draft, tables))

    digests = _build_digest_steps(draft, facts, summaries.promo_summary)
    with room_for_lines(spark, facts.kept):
        run_concurrently(spark, {"lines": write_lines} | digests | other_steps)
    if sheets:
        shown = _TABLE_TO_SHEET | {
            name: name for name in draft.tables if name.startswith("top_")
        }
        export_sheets(
            draft,
            {sheet: draft.tables[table] for sheet, table in shown.items()},
            sheets,
        )
        export_shop_sheets(draft, draft.tables["by_shop"], sheets)
    draft.commit()
    return draft.tables


def _build_table_steps(draft: Draft, tables: Mapping[str, DataFrame]) -> Steps:
    return {
        name: partial(draft.write_table, name, rows) for name, rows in tables.items()
    }


def _build_digest_steps(
    draft: Draft, facts: Facts, *digests: Callable[[DataFrame, ReportRules], DataFrame]
) -> Steps:
    """Steps that write each digest under its name, and the rankings of promotions."""

    def write_digest(digest: Callable) -> None:
        draft.write_table(digest.__name__, digest(facts.rows, facts.rules))

    def write_rankings() -> None:
        tables = rankings.promotion_rankings(facts.rows, facts.rules)
        run_concurrently(facts.rows.sparkSession, _build_table_steps(draft, tables))

    draft.rows_set_aside["excluded"] = facts.excluded
    return {digest.__name__: partial(write_digest, digest) for digest in digests} | {
        "rankings": write_rankings
    }


def _build_feed_steps(draft: Draft, feeds: _Feeds) -> Steps:
    """Steps that write the XML that was set aside. They also note how much of the feeds was and was not read."""

    def write_rejected(name: str, rejected: DataFrame) -> None:
        written = draft.write_table(name, rejected)
        draft.rows_set_aside[name] = draft.rows_written[name]
        if name == "refused_files":
            report_rejected_files(written, draft.path(name))

    draft.rows_read |= {
        "lines": feeds.receipts.accepted_rows,
        "discounts": feeds.discounts.accepted_rows,
    }
    if feeds.options.strict:
        rejected = {
            "refused_files": feeds.discounts.rejected.union(feeds.receipts.rejected)
        }
    else:
        rejected = {
            "refused_files": feeds.discounts.rejected,
            "damaged_purchases": feeds.receipts.rejected,
        }
    return {
        name: partial(write_rejected, name, rows) for name, rows in rejected.items()
    }
