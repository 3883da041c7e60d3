"""Jobs that profile the planning journal, publish its calendar and upsert dictionary entries from it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import DICTIONARY_KEY, DICTIONARY_NAME_COLUMNS
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.plans import calendar, levels
from tillfold.plans.profiling import head_sample, profile_columns
from tillfold.sinks.outputs import write_table, write_tables
from tillfold.sinks.stored import StoredTable
from tillfold.sources import schemas


class DuplicateKeyError(RuntimeError):
    """Raised when a write would leave duplicate keys in a table."""


def save_journal_sample(journal: DataFrame, folder: str) -> DataFrame:
    """Write the export's first rows, with all columns, to the `sample` table and return them."""
    return write_table(head_sample(journal), f"{folder}/sample")


def profile_journal(journal: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the full export's column `profile` and `sample` tables and return both."""
    return write_tables(
        {"profile": profile_columns(journal), "sample": head_sample(journal)}, folder
    )


def publish_calendar(
    journal: DataFrame, folder: str, as_of: date
) -> dict[str, DataFrame]:
    """Overwrite the five calendar tables and return them. Nothing is written if a required column is missing."""
    schemas.require_columns(
        journal.columns, calendar.CALENDAR_COLUMNS, "The journal export"
    )
    tables = {
        "journal_items": calendar.journal_items(journal),
        "item_offer_terms": calendar.item_offer_terms(journal),
        "project_overview": calendar.project_overview(journal, as_of),
        "project_items": calendar.project_items(journal),
        "project_outline": calendar.project_outline(journal),
    }
    return write_tables(tables, folder)


def build_calendar_index(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per project in a published calendar, with its start date and row count per table."""
    index = tables["project_overview"].select(
        "project_id", "from_date", "days_until_start", "item_count"
    )
    count_columns = {
        "journal_items": "journal_item_rows",
        "project_items": "item_rows",
        "project_outline": "outline_rows",
    }
    for table, column in count_columns.items():
        index = index.join(
            tables[table].groupBy("project_id").agg(F.count("*").alias(column)),
            "project_id",
        )
    return index


def split_journal(journal: DataFrame, folder: str) -> DataFrame:
    """Overwrite one table per plan level and the `conflicts` table, and return an index of all records."""
    tables = write_tables(
        {name: levels.build_level_table(journal, name) for name in levels.LEVELS},
        folder,
    )
    records = levels.build_record_index(tables)
    write_table(records.filter(F.size("conflicts") > 0), f"{folder}/conflicts")
    return records


def refresh_dictionary(
    dictionary: DataFrame, journal: DataFrame, folder: str
) -> DataFrame:
    """Upsert the stored dictionary from the journal and return it, with the `action` taken on each entry.

    The first run seeds the table with `dictionary`, deduplicated by key. Missing entries are inserted and null
    names are filled in; manually entered values are never overwritten or deleted.
    """
    table = StoredTable(
        journal.sparkSession,
        f"{folder}/dictionary",
        f"{schemas.PROMO_DICTIONARY}, action string",
    )
    entries = dictionary.groupBy(*DICTIONARY_KEY).agg(
        *[F.min(name).alias(name) for name in DICTIONARY_NAME_COLUMNS]
    )
    table.seed(entries.withColumn("action", F.lit("kept")))
    table.rewrite(
        lambda current: _upsert_entries(current, journal), check=_require_unique_keys
    )
    return table.read()


def _upsert_entries(entries: DataFrame, journal: DataFrame) -> DataFrame:
    journal_entries = (
        journal.filter(all_not_null("item_id", "journal_id"))
        .groupBy(
            F.col("item_id").alias("goods_code"),
            F.col("journal_id").alias("promo_code"),
        )
        .agg(
            F.min("project_name").alias("project_name"),
            F.min("item_name").alias("item_name"),
        )
    )
    promo_name = F.coalesce("promo_name", "project_name")
    product_name = F.coalesce("product_name", "item_name")
    is_unchanged = promo_name.eqNullSafe(F.col("promo_name")) & product_name.eqNullSafe(
        F.col("product_name")
    )
    action = (
        F.when(F.col("action").isNull(), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return join_null_safe(entries, journal_entries, DICTIONARY_KEY, "full").withColumns(
        {"promo_name": promo_name, "product_name": product_name, "action": action}
    )


def _require_unique_keys(entries: DataFrame) -> None:
    duplicate = (
        entries.groupBy(*DICTIONARY_KEY).count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"Goods {duplicate.goods_code} with code {duplicate.promo_code} occur twice"
        )
