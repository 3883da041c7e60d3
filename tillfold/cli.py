"""Command-line interface: `python -m tillfold <command> --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillfold.catalog import get_all_queries
from tillfold.functions.dates import ISO_DATE_FORMAT
from tillfold.jobs import history, ingest, journal, nightly, reports
from tillfold.jobs.archive import DeliveryArchive
from tillfold.jobs.backfill import backfill_daily_summaries
from tillfold.jobs.colocated import ColocatedSales
from tillfold.jobs.erasure import STORE_NAMES, CardStores
from tillfold.jobs.late_data import refresh_item_totals
from tillfold.jobs.periods import DailySummaryStore
from tillfold.jobs.restatement import ShopTotals
from tillfold.jobs.sheets import SheetOptions
from tillfold.jobs.shop_release import ShopRelease
from tillfold.report.detail import MISSING_LABELS
from tillfold.report.enrichment import attach_promotions
from tillfold.report.queries import enriched_lines, metric_lines
from tillfold.report.rules import BY_CODE, BY_NAME, ReportRules
from tillfold.session import build_session
from tillfold.sinks import outputs, releases
from tillfold.sources import schemas
from tillfold.sources.exports import read_promo_dictionary, read_promo_journal
from tillfold.sources.feeds import Feed
from tillfold.sources.files import read_feed_files, stream_feed_files
from tillfold.sources.large_files import LargeFiles, open_feed
from tillfold.sources.layouts import RECEIPTS
from tillfold.sources.tables import Tables
from tillfold.streaming.card_bursts import start_card_bursts
from tillfold.streaming.current_receipts import start_current_receipts
from tillfold.streaming.deliveries import (
    TOLERANCE_HOURS,
    send_heartbeat,
    stream_deliveries,
)
from tillfold.streaming.discount_match import start_discount_match
from tillfold.streaming.feed_ingest import start_feed_ingest
from tillfold.streaming.hourly_sales import start_hourly_sales
from tillfold.streaming.promo_days import start_promo_day_discounts
from tillfold.streaming.spend_alerts import start_spend_alerts
from tillfold.streaming.writers import AVAILABLE_NOW, Trigger

# Maps each streaming job to its start function and the inputs passed before the output directory.
_STREAM_JOBS = {
    "discount-match": (start_discount_match, "lines", "discounts"),
    "promo-days": (start_promo_day_discounts, "discounts", "dictionary"),
    "hourly-sales": (start_hourly_sales, "lines"),
    "current-receipts": (start_current_receipts, "lines"),
    "card-bursts": (start_card_bursts, "discounts"),
    "spend-alerts": (start_spend_alerts, "discounts"),
}

# CLI options are derived from each command's function parameters; those without a default are required.
_OPTIONS = {
    "name": {"help": "a name from `list`"},
    "data": {"help": "folder of the input tables"},
    "receipts": {
        "help": "receipt XML files: a folder or glob, or a .parquet table of deliveries"
    },
    "discounts": {
        "help": "discount XML files: a folder or glob, or a .parquet table of deliveries"
    },
    "dictionary": {"help": "promotion dictionary: CSV files or a .parquet table"},
    "export": {"help": "journal export: CSV files or a .parquet table"},
    "job": {"help": "the streaming job", "choices": _STREAM_JOBS},
    "inbox": {"help": "folder in whose `lines` and `discounts` Parquet files arrive"},
    "output": {"help": "folder to write into"},
    "run_date": {
        "help": "yyyy-mm-dd; names the run's outputs",
        "type": date.fromisoformat,
    },
    "as_of": {
        "help": "yyyy-mm-dd; the day that countdowns start from",
        "type": date.fromisoformat,
    },
    "before": {
        "help": "yyyy-mm-dd; stop short of this day",
        "type": date.fromisoformat,
    },
    "loaded_through": {
        "help": "yyyy-mm-ddThh:mm; all earlier loads have arrived",
        "type": datetime.fromisoformat,
    },
    "exclude": {
        "help": "promotions to remove before any total (default: cash rounding)",
        "nargs": "*",
    },
    "unranked": {
        "help": "promotions to leave out of the rankings (default: the ticket)",
        "nargs": "*",
    },
    "corrected": {
        "help": "count each line once, and receipts by their full key",
        "action": "store_true",
    },
    "only_promoted": {
        "help": "leave unpromoted rows out of the detail",
        "action": "store_true",
    },
    "csv": {"help": "write CSV for spreadsheets", "action": "store_true"},
    "headings": {
        "help": 'JSON file of headings for CSV sheets, such as {"detail": {"shop": "Store"}}'
    },
    "labels": {
        "help": 'JSON file of labels for missing names, such as {"promo_name": "none"}'
    },
    "day_format": {"help": f"how the feeds write days (default: {ISO_DATE_FORMAT})"},
    "keep_extras": {
        "help": "keep attributes that the feeds' layouts do not declare",
        "action": "store_true",
    },
    "recover": {
        "help": "count the lines that can be salvaged from damaged receipts",
        "action": "store_true",
    },
    "cut_off": {
        "help": "yyyy-mm-ddThh:mm; leave files received from then on",
        "type": datetime.fromisoformat,
    },
    "tolerance_hours": {
        "help": "how far deliveries may stray from the order of their load times",
        "type": int,
    },
    "strict": {"help": "fail if any file is refused", "action": "store_true"},
    "every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "large_files": {
        "help": "let many tasks share each XML file (default: if any is over 64 MB)",
        "action": argparse.BooleanOptionalAction,
    },
    "whole_files": {
        "help": "refuse a damaged receipt file whole, not just its damage",
        "action": "store_true",
    },
    "list_purchases": {
        "help": "add a table that tells what became of each purchase",
        "action": "store_true",
    },
    "bom": {
        "help": "start each CSV file with a byte order mark",
        "action": argparse.BooleanOptionalAction,
    },
    "all_shops": {"help": "title of the sheet of all shops"},
    "shop_prefix": {"help": "what precedes a shop's number in the title of its sheet"},
    "shop_totals": {
        "help": "keep shop turnover and the log of its changes from now on",
        "action": "store_true",
    },
    "store": {"help": "folder that an earlier command has written"},
    "days": {
        "help": "yyyy-mm-dd ...; only these days",
        "nargs": "+",
        "type": date.fromisoformat,
    },
    "first_day": {
        "help": "yyyy-mm-dd; the period's first day",
        "type": date.fromisoformat,
    },
    "last_day": {
        "help": "yyyy-mm-dd; the period's last day",
        "type": date.fromisoformat,
    },
    "buckets": {
        "help": "how many tasks a join gets; fixed by the first run",
        "type": int,
    },
    "load": {"help": "a name for these rows; a load that has finished is not repeated"},
    "horizon": {
        "help": "yyyy-mm-ddThh:mm; the earliest moment to keep answerable",
        "type": datetime.fromisoformat,
    },
    "moment": {
        "help": "yyyy-mm-ddThh:mm; count what was loaded before",
        "type": datetime.fromisoformat,
    },
    "unused_since": {
        "help": "yyyy-mm-ddThh:mm; erase cards not mentioned since",
        "type": datetime.fromisoformat,
    },
    "cards": {"help": "Parquet table with the card_number of each card to erase"},
}


def _read(
    spark: SparkSession, path: str, read_files: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    return (
        spark.read.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else read_files(spark, path)
    )


def _load_feed(spark: SparkSession, path: str, large_files: bool | None) -> Feed:
    return _read(
        spark,
        path,
        {None: open_feed, True: LargeFiles, False: read_feed_files}[large_files],
    )


def _rules(
    rules: ReportRules, exclude: list | None, unranked: list | None, corrected: bool
) -> ReportRules:
    overrides = {"excluded": exclude, "unranked": unranked}
    rules = replace(
        rules,
        **{
            field: tuple(names)
            for field, names in overrides.items()
            if names is not None
        },
    )
    return rules.corrected() if corrected else rules


def _read_json_file(path: str | None) -> dict:
    return json.loads(Path(path).read_text("utf-8")) if path else {}


def _build_trigger(every: str | None) -> Trigger:
    return {"processingTime": every} if every else AVAILABLE_NOW


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Run a query and show its first rows, or write the result to <output>/<name> alongside any tables it saves."""
    query_fn = get_all_queries()[name]
    saves_tables = "folder" in inspect.signature(query_fn).parameters
    result_df = (
        query_fn(spark, data, folder=output) if saves_tables else query_fn(spark, data)
    )
    if output:
        save = outputs.save_csv if csv else outputs.save
        save(result_df, f"{output}/{name}")
    else:
        result_df.show()


def report_by_name(
    spark: SparkSession,
    receipts: str,
    discounts: str,
    dictionary: str,
    output: str,
    run_date: date,
    exclude: list[str] | None = None,
    unranked: list[str] | None = None,
    corrected: bool = False,
    csv: bool = False,
    headings: str | None = None,
    labels: str | None = None,
    day_format: str = ISO_DATE_FORMAT,
    keep_extras: bool = False,
    recover: bool = False,
    large_files: bool | None = None,
    whole_files: bool = False,
    list_purchases: bool = False,
    bom: bool = False,
    all_shops: str = SheetOptions.all_shops,
    shop_prefix: str = SheetOptions.shop_prefix,
) -> None:
    """Publish the main report from the receipt and discount feeds and the promotion dictionary."""
    reports.report_by_name(
        *[_load_feed(spark, path, large_files) for path in (receipts, discounts)],
        _read(spark, dictionary, read_promo_dictionary),
        output,
        run_date,
        _rules(BY_NAME, exclude, unranked, corrected),
        MISSING_LABELS | _read_json_file(labels),
        (
            SheetOptions(_read_json_file(headings), bom, all_shops, shop_prefix)
            if csv or headings
            else None
        ),
        reports.FeedOptions(day_format, keep_extras, recover, whole_files),
        list_purchases,
    )


def report_by_code(
    spark: SparkSession,
    receipts: str,
    discounts: str,
    output: str,
    exclude: list[str] | None = None,
    unranked: list[str] | None = None,
    corrected: bool = False,
    only_promoted: bool = False,
    csv: bool = False,
    headings: str | None = None,
    day_format: str = ISO_DATE_FORMAT,
    keep_extras: bool = False,
    recover: bool = False,
    large_files: bool | None = None,
    whole_files: bool = False,
    bom: bool = False,
) -> None:
    """Publish the report by promotion code from the receipt and discount feeds."""
    reports.report_by_code(
        *[_load_feed(spark, path, large_files) for path in (receipts, discounts)],
        output,
        _rules(BY_CODE, exclude, unranked, corrected),
        only_promoted,
        SheetOptions(_read_json_file(headings), bom) if csv or headings else None,
        reports.FeedOptions(day_format, keep_extras, recover, whole_files),
    )


def release_shops(
    spark: SparkSession,
    data: str,
    output: str,
    run_date: date,
    corrected: bool = False,
    headings: str | None = None,
    bom: bool = True,
    all_shops: str = SheetOptions.all_shops,
    shop_prefix: str = SheetOptions.shop_prefix,
) -> None:
    """Publish per-shop sheets and the rankings from the input tables."""
    tables = Tables(spark, data)
    sheet_options = SheetOptions(_read_json_file(headings), bom, all_shops, shop_prefix)
    rules = _rules(BY_NAME, None, None, corrected)
    ShopRelease(
        tables.lines,
        tables.discounts,
        tables.dictionary,
        output,
        run_date,
        sheet_options,
        rules,
    ).run()


def show_release(spark: SparkSession, store: str) -> None:
    """Print the current table and sheet paths of a report or snapshot, followed by its run history."""
    release = releases.Release.current(spark, store)
    for name in release.record["tables"]:
        print(f"table {name}: {release.path(name)}")
    for title, name in release.sheets.items():
        print(f"sheet {title}: {release.path(name)}")
    for name in release.damaged():
        print(f"damaged since its release: {release.path(name)}")
    releases.run_records(spark, store).orderBy("run").show(
        release.run, truncate=False, vertical=True
    )


def roll_back(spark: SparkSession, store: str) -> None:
    """Roll back a report or snapshot to its previous release."""
    print(
        f"Restored the outputs of run {releases.roll_back(spark, store).record['restores']}"
    )


def ingest_receipts(
    spark: SparkSession, receipts: str, output: str, large_files: bool | None = None
) -> None:
    """Parse receipt files into typed lines and quarantine malformed purchases."""
    ingest.ingest_receipts(_load_feed(spark, receipts, large_files), output)


def ingest_discounts(
    spark: SparkSession,
    discounts: str,
    output: str,
    strict: bool = False,
    large_files: bool | None = None,
) -> None:
    """Parse discount files into typed discounts and record rejected files."""
    ingest.ingest_discounts(
        _load_feed(spark, discounts, large_files), output, fail_on_refusal=strict
    )


def follow_receipts(
    spark: SparkSession, receipts: str, output: str, every: str | None = None
) -> None:
    """Ingest the receipt files that arrived since the last checkpoint, each exactly once."""
    start_feed_ingest(
        stream_feed_files(spark, receipts), output, trigger=_build_trigger(every)
    ).awaitTermination()


def follow(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    dictionary: str | None = None,
    every: str | None = None,
    tolerance_hours: int = TOLERANCE_HOURS,
) -> None:
    """Run a streaming job on the lines and discounts that arrived since the last checkpoint."""
    start_job, *input_names = _STREAM_JOBS[job]
    if "dictionary" in input_names and not dictionary:
        raise SystemExit(f"{job} needs --dictionary")
    readers = {
        "lines": lambda: stream_deliveries(
            spark, f"{inbox}/lines", schemas.RECEIPT_LINES
        ),
        "discounts": lambda: stream_deliveries(
            spark, f"{inbox}/discounts", schemas.LINE_DISCOUNTS
        ),
        "dictionary": lambda: _read(spark, dictionary, read_promo_dictionary),
    }
    kwargs = (
        {"tolerance_hours": tolerance_hours}
        if "tolerance_hours" in inspect.signature(start_job).parameters
        else {}
    )
    start_job(
        *[readers[name]() for name in input_names],
        output,
        trigger=_build_trigger(every),
        **kwargs,
    ).awaitTermination()


def heartbeat(spark: SparkSession, inbox: str, loaded_through: datetime) -> None:
    """Send a heartbeat that advances the streaming jobs' watermarks so they emit pending results."""
    for stream in ("lines", "discounts"):
        send_heartbeat(spark, f"{inbox}/{stream}", loaded_through)


def merge_receipts(
    spark: SparkSession,
    receipts: str,
    output: str,
    data: str | None = None,
    day_format: str = ISO_DATE_FORMAT,
    keep_extras: bool = False,
    large_files: bool | None = None,
) -> None:
    """Upsert new and corrected receipts into the line history, optionally seeding it from the input lines."""
    if data:
        history.get_line_history(spark, output).seed(Tables(spark, data).lines)
    history.merge_line_files(
        _load_feed(spark, receipts, large_files),
        output,
        RECEIPTS.adapted(day_format, keep_extras),
    )


def close_history(
    spark: SparkSession,
    receipts: str,
    discounts: str,
    dictionary: str,
    output: str,
    cut_off: datetime | None = None,
    data: str | None = None,
    shop_totals: bool = False,
    large_files: bool | None = None,
) -> None:
    """Merge new files from both feeds into the history, optionally seeded from input tables, and update its totals."""
    dictionary_df = _read(spark, dictionary, read_promo_dictionary)
    if data:
        tables = Tables(spark, data)
        nightly.initialize_history(
            tables.lines, tables.discounts, dictionary_df, output
        )
    feeds = [_load_feed(spark, path, large_files) for path in (receipts, discounts)]
    nightly.close_history(*feeds, dictionary_df, output, cut_off, shop_totals)


def split_journal(spark: SparkSession, export: str, output: str) -> None:
    """Normalize the journal export into project, journal, offer line, item and placement tables."""
    journal.split_journal(_read(spark, export, read_promo_journal), output)


def profile_journal(spark: SparkSession, export: str, output: str) -> None:
    """Write a column profile and a sample of the journal export."""
    journal.profile_journal(_read(spark, export, read_promo_journal), output)


def publish_calendar(
    spark: SparkSession, export: str, output: str, as_of: date
) -> None:
    """Publish the promotion calendar from the journal export."""
    journal.publish_calendar(_read(spark, export, read_promo_journal), output, as_of)


def publish_shops(spark: SparkSession, data: str, output: str) -> None:
    """Overwrite the metric lines of the shops in this run, leaving other shops in the table unchanged."""
    outputs.publish_shops(metric_lines(spark, data), output)


def snapshot(spark: SparkSession, data: str, output: str, run_date: date) -> None:
    """Write a snapshot of the receipt lines for the run date."""
    releases.write_snapshot(Tables(spark, data).lines, output, run_date)


def backfill(
    spark: SparkSession, data: str, output: str, before: date | None = None
) -> None:
    """Backfill missing daily promotion summaries."""
    tables = Tables(spark, data)
    backfill_daily_summaries(
        tables.lines, tables.discounts, tables.dictionary, output, before
    )


def refresh_totals(spark: SparkSession, data: str, output: str) -> None:
    """Update the stored item totals with new and late-arriving deliveries."""
    tables = Tables(spark, data)
    refresh_item_totals(tables.lines, tables.discounts, tables.dictionary, output)


def refresh_dictionary(spark: SparkSession, data: str, output: str) -> None:
    """Fill in missing entries and names in the stored dictionary from the journal."""
    tables = Tables(spark, data)
    journal.refresh_dictionary(tables.dictionary, tables.journal, output)


def restate_turnover(spark: SparkSession, data: str, output: str) -> None:
    """Merge new or historical lines and discounts into the stored shop turnover, logging each changed shop-day."""
    tables = Tables(spark, data)
    ShopTotals(spark, output).take(tables.lines, tables.discounts, tables.dictionary)


def summarise_days(
    spark: SparkSession, data: str, output: str, days: list[date] | None = None
) -> None:
    """Add or overwrite the daily summaries used to build period reports."""
    DailySummaryStore(spark, output).store(enriched_lines(spark, data), days)


def report_period(
    spark: SparkSession,
    store: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Publish a period's promotion summary and ranking by receipt count, using only the daily summaries."""
    summaries = DailySummaryStore(spark, store)
    draft = releases.Draft(spark, output)
    for query_fn in (summaries.promo_summary, summaries.top_promos_by_receipts):
        draft.write_table(query_fn.__name__, query_fn(first_day, last_day))
    draft.commit()


def colocate(
    spark: SparkSession, data: str, output: str, buckets: int | None = None
) -> None:
    """Add or overwrite days in the bucketed line and discount tables, which join without a shuffle."""
    tables = Tables(spark, data)
    ColocatedSales(spark, output).put_days(tables.lines, tables.discounts, buckets)


def report_colocated(
    spark: SparkSession,
    store: str,
    dictionary: str,
    output: str,
    days: list[date] | None = None,
) -> None:
    """Publish the main report from the bucketed tables."""
    dictionary_df = _read(spark, dictionary, read_promo_dictionary)
    reports.report_from_rows(
        ColocatedSales(spark, store).named(dictionary_df, days), output
    )


def archive(spark: SparkSession, data: str, output: str, load: str) -> None:
    """Append lines and discounts to the delivery archive."""
    tables = Tables(spark, data)
    DeliveryArchive(spark, output).load(tables.lines, tables.discounts, load)


def compact(spark: SparkSession, store: str, horizon: datetime) -> None:
    """Delete archived deliveries superseded before the retention horizon and compact small files."""
    DeliveryArchive(spark, store).compact(horizon)


def report_as_of(
    spark: SparkSession, store: str, dictionary: str, output: str, moment: datetime
) -> None:
    """Publish the main report from the archive as of an earlier point in time."""
    dictionary_df = _read(spark, dictionary, read_promo_dictionary)
    reports.report_from_rows(
        attach_promotions(*DeliveryArchive(spark, store).as_of(moment), dictionary_df),
        output,
    )


def store_cards(spark: SparkSession, data: str, output: str) -> None:
    """Add discounts, card scans and discount files to the stores that support card erasure."""
    CardStores(spark, output).add(
        {name: Tables(spark, data).read(name) for name in STORE_NAMES}
    )


def erase_cards(
    spark: SparkSession,
    store: str,
    unused_since: datetime | None = None,
    cards: str | None = None,
) -> None:
    """Permanently erase inactive cards, or the cards listed in a table, from the stores."""
    if bool(unused_since) == bool(cards):
        raise SystemExit("erase-cards needs either --unused-since or --cards")
    if cards:
        CardStores(spark, store).erase(spark.read.parquet(cards))
    else:
        CardStores(spark, store).erase_dormant(unused_since)


_COMMANDS = (
    query,
    report_by_name,
    report_by_code,
    release_shops,
    show_release,
    roll_back,
    ingest_receipts,
    ingest_discounts,
    follow_receipts,
    follow,
    heartbeat,
    merge_receipts,
    close_history,
    split_journal,
    profile_journal,
    publish_calendar,
    publish_shops,
    snapshot,
    backfill,
    refresh_totals,
    refresh_dictionary,
    restate_turnover,
    summarise_days,
    report_period,
    colocate,
    report_colocated,
    archive,
    compact,
    report_as_of,
    store_cards,
    erase_cards,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillfold", description="Retail sales and promotion analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + param.name.replace("_", "-")
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(flag, **kwargs, **_OPTIONS[param.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in get_all_queries().items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
    elif command is query and options["name"] not in get_all_queries():
        parser.error(f"there is no query {options['name']!r}; see `tillfold list`")
    else:
        logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
        logging.getLogger("tillfold").setLevel(logging.INFO)
        command(SparkSession.getActiveSession() or build_session(), **options)
