"""Erase loyalty card numbers from stored discounts, card scans and raw XML, leaving the sales data unchanged.

A mention of a card is a non-empty `card_number`, or a non-empty `card-number` attribute value with a matching
closing quote, even in a malformed file. Card numbers are matched exactly, without normalization.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import extract_date, wall_time_literal
from tillfold.operators.joins import join_lookup, join_null_safe
from tillfold.sinks.days import DayPartitionedTable
from tillfold.sinks.outputs import run_concurrently
from tillfold.sinks.scratch import WorkingTable

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "load_day"
_CARD_ATTRIBUTE_PATTERN = r"""(?<![\w.:-])card-number\s*=\s*(?:"[^"]*"|'[^']*')"""
_ATTRIBUTE_VALUE_PATTERN = r"""(?s)(?<=["']).*(?=["']\z)"""
# Columns used to distribute the rows of a hot key, such as the guest card, across tasks to avoid skew.
_SALE_KEY = ("shop", "till", "shift", "receipt_no", "loaded_at")


def _attributes(files: DataFrame) -> DataFrame:
    """Return one row per `card-number` attribute, with its file, position (`place`), `text` and `card_number`."""
    matches = F.regexp_extract_all("xml_text", F.lit(_CARD_ATTRIBUTE_PATTERN), 0)
    matches_df = files.withColumns(
        {"text_hash": F.xxhash64("xml_text"), "xml_text": matches}
    )
    attributes = matches_df.select(
        "*", F.posexplode_outer("xml_text").alias("place", "text")
    ).drop("xml_text")
    return attributes.withColumn(
        "card_number", F.regexp_extract("text", _ATTRIBUTE_VALUE_PATTERN, 0)
    )


def _nullify_card_numbers(rows: DataFrame, cards: DataFrame) -> DataFrame:
    flagged_df = join_lookup(rows, cards, ["card_number"], _SALE_KEY, "left")
    return flagged_df.withColumn(
        "card_number", F.when(F.col("_erase").isNull(), F.col("card_number"))
    ).drop("_erase")


def _delete_card_rows(rows: DataFrame, cards: DataFrame) -> DataFrame:
    return join_lookup(rows, cards, ["card_number"], _SALE_KEY, "left_anti")


def _redact_card_attributes(files: DataFrame, cards: DataFrame) -> DataFrame:
    """Join only the extracted attributes to `cards`, redact the matches, and reassemble the XML in its original order."""
    file_key = ["file_id", "text_hash"]
    flagged_df = join_lookup(
        _attributes(files), cards, ["card_number"], [*file_key, "place"], "left"
    )
    text = (
        F.when(F.col("_erase"), F.regexp_replace("text", _ATTRIBUTE_VALUE_PATTERN, ""))
        .otherwise(F.col("text"))
        .alias("text")
    )
    sorted_attrs = F.sort_array(F.collect_set(F.struct("place", text)))["text"]
    changed_df = (
        flagged_df.groupBy(*file_key)
        .agg(sorted_attrs.alias("_attributes"), F.max("_erase").alias("_erase"))
        .filter("_erase")
    )
    joined_df = join_null_safe(
        files.withColumn("text_hash", F.xxhash64("xml_text")),
        changed_df,
        file_key,
        "left",
    )
    interleaved = F.zip_with(
        F.split("xml_text", _CARD_ATTRIBUTE_PATTERN),
        "_attributes",
        lambda segment, attr: F.concat_ws("", segment, attr),
    )
    redacted_xml = F.when(F.col("_erase"), F.array_join(interleaved, "")).otherwise(
        F.col("xml_text")
    )
    return joined_df.withColumn("xml_text", redacted_xml).select(*files.columns)


@dataclass(frozen=True)
class _StoreSpec:
    """A store's arrival time column, and its functions to extract one `card_number` row per use and to erase cards."""

    time_col: str
    uses: Callable[[DataFrame], DataFrame]
    erase: Callable[[DataFrame, DataFrame], DataFrame]


_STORE_SPECS = {
    "line_discounts": _StoreSpec("loaded_at", lambda rows: rows, _nullify_card_numbers),
    "receipt_cards": _StoreSpec("loaded_at", lambda rows: rows, _delete_card_rows),
    "discount_feed": _StoreSpec("received_at", _attributes, _redact_card_attributes),
}
STORE_NAMES = tuple(_STORE_SPECS)


class CardStores:
    """The `line_discounts`, `receipt_cards` and `discount_feed` stores under a folder, partitioned by `load_day`.

    Erasing a card nulls its number in the discounts, deletes its scans and redacts its attributes in the XML files.
    Only partitions that mention an erased card are rewritten, and their old rows are not retained; see
    `DayPartitionedTable`. The list of cards to erase is kept only in scratch tables, which are removed afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._stores = {
            name: DayPartitionedTable(spark, f"{folder}/{name}", _PARTITION_COLUMN)
            for name in _STORE_SPECS
        }

    def add(self, tables: Mapping[str, DataFrame]) -> None:
        """Append each DataFrame to the store with the same name."""
        dated_tables = {
            name: df.withColumn(
                _PARTITION_COLUMN, extract_date(_STORE_SPECS[name].time_col)
            )
            for name, df in tables.items()
        }
        run_concurrently(
            self._spark,
            {
                name: partial(self._stores[name].append, df)
                for name, df in dated_tables.items()
            },
        )

    def read(self, store: str) -> DataFrame:
        """Return all rows of the given store."""
        return self._stores[store].read()

    def mentions(self) -> DataFrame:
        """Return the `mentions` count and `latest` arrival time per `store`, `load_day` and `card_number`."""
        store_dfs = [
            spec.uses(self.read(name)).select(
                F.lit(name), _PARTITION_COLUMN, "card_number", spec.time_col
            )
            for name, spec in _STORE_SPECS.items()
        ]
        card_uses = reduce(DataFrame.union, store_dfs).toDF(
            "store", _PARTITION_COLUMN, "card_number", "arrived"
        )
        grouped = card_uses.filter(F.col("card_number") != "").groupBy(
            "store", _PARTITION_COLUMN, "card_number"
        )
        return grouped.agg(
            F.count("*").alias("mentions"), F.max("arrived").alias("latest")
        )

    def contents(self) -> DataFrame:
        """Return `row_count`, `mentions`, distinct `cards` and, for files, `text_bytes` per `store` and `load_day`."""
        store_dfs = []
        for name in _STORE_SPECS:
            df = self.read(name)
            size = (
                F.octet_length("xml_text")
                if "xml_text" in df.columns
                else F.lit(None).cast("int")
            )
            store_dfs.append(
                df.select(
                    F.lit(name).alias("store"), _PARTITION_COLUMN, size.alias("size")
                )
            )
        keys = ("store", _PARTITION_COLUMN)
        sizes = reduce(DataFrame.union, store_dfs).groupBy(*keys)
        sizes = sizes.agg(
            F.count("*").alias("row_count"), F.sum("size").alias("text_bytes")
        )
        card_counts = (
            self.mentions()
            .groupBy(*keys)
            .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("cards"))
        )
        stats_df = join_null_safe(sizes, card_counts, keys, "left").fillna(
            0, ["mentions", "cards"]
        )
        return stats_df.select(*keys, "row_count", "mentions", "cards", "text_bytes")

    def erase_dormant(self, cut_off: date) -> None:
        """Erase the cards whose latest mention across all stores is before the cut-off.

        A partially erased card is still dormant, so a run that fails between two stores can safely be retried.
        """
        with WorkingTable("mentions") as scratch_table:
            mentions = scratch_table.replace(self.mentions())
            cards = mentions.groupBy("card_number").agg(F.max("latest").alias("latest"))
            self._erase(
                cards.filter(F.col("latest") < wall_time_literal(cut_off)), mentions
            )

    def erase(self, cards: DataFrame) -> None:
        """Erase the cards listed in the `card_number` column, regardless of when they were last used."""
        self._erase(cards, self.mentions())

    def record(self) -> DataFrame:
        """Return the audit log: mentions `erased` per `store`, `erasure_no` and each `load_day` stored at the time."""
        store_dfs = [
            store.rewrites.table(
                "erased array<struct<load_day: date, erased: bigint>>"
            ).select(
                F.lit(name).alias("store"),
                F.col("number").alias("erasure_no"),
                F.inline("erased"),
            )
            for name, store in self._stores.items()
        ]
        return reduce(DataFrame.union, store_dfs)

    def _erase(self, cards: DataFrame, mentions: DataFrame) -> None:
        cards = cards.filter(F.col("card_number") != "").select(
            "card_number", F.lit(True).alias("_erase")
        )
        with WorkingTable("cards") as scratch_table:
            cards = scratch_table.replace(cards.distinct())
            # Safe to collect: there is at most one row per store and day.
            daily_counts = (
                mentions.join(cards, "card_number")
                .groupBy("store", _PARTITION_COLUMN)
                .sum("mentions")
                .collect()
            )
            counts = {
                name: {
                    day: erased for store, day, erased in daily_counts if store == name
                }
                for name in _STORE_SPECS
            }
            run_concurrently(
                self._spark,
                {
                    name: partial(self._erase_in, name, cards, counts[name])
                    for name in _STORE_SPECS
                },
            )

    def _erase_in(
        self, name: str, cards: DataFrame, counts: Mapping[date | None, int]
    ) -> None:
        """Rewrite the day partitions in `counts`. The audit record is part of the same commit to avoid double counting."""
        store = self._stores[name]
        audit_record = [
            {_PARTITION_COLUMN: day, "erased": counts.get(day, 0)}
            for day in store.days()
        ]
        store.rewrite(
            counts, partial(_STORE_SPECS[name].erase, cards=cards), erased=audit_record
        )
        for path in store.abandoned_folders():
            log.warning(
                "%s was left by a killed job and may hold erased cards; remove it", path
            )
