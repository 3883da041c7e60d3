"""Normalize the planning export into its five source tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillfold.functions.dates import extract_date
from tillfold.operators.ranking import first_per_group
from tillfold.sources import schemas


@dataclass(frozen=True)
class Level:
    """Names of a source table's record ID, version, parent ID and end date columns."""

    record_id: str
    version: str
    parent_id: str | None = None
    end: str | None = None


# Listed in export order. Each level's block of columns ends with its record ID.
LEVELS = {
    "project": Level("recid", "recversion", end="to_date"),
    "journal": Level("recid16", "recversion15", "recid", end="journal_to"),
    "offer_line": Level("recid24", "recversion23", "recid16"),
    "item": Level("recid32", "recversion31", "recid16"),
    "placement": Level("recid44", "recversion43", "recid32"),
}


def level_columns(level_name: str) -> list[str]:
    """Return a level's column names.

    `promo_value` is exported with the journal columns but varies by item, so it is assigned to the item level.
    """
    columns = [
        column
        for column in StructType.fromDDL(schemas.PROMO_JOURNAL).names
        if column != "promo_value"
    ]
    offsets = [0, *[columns.index(level.record_id) + 1 for level in LEVELS.values()]]
    level_idx = list(LEVELS).index(level_name)
    return columns[offsets[level_idx] : offsets[level_idx + 1]] + ["promo_value"] * (
        level_name == "item"
    )


def build_level_table(journal: DataFrame, level_name: str) -> DataFrame:
    """Return the latest version of each record in a level, with its `parent_id`.

    If rows of that version have conflicting values, the maximum is used and the column is listed in `conflicts`.
    """
    level = LEVELS[level_name]
    columns = level_columns(level_name)
    value_cols = [
        column for column in columns if column not in (level.record_id, level.version)
    ]
    conflict_exprs = [
        F.when(F.min(column) != F.max(column), column) for column in sorted(value_cols)
    ]
    versions = (
        journal.filter(F.col(level.record_id).isNotNull())
        .groupBy(level.record_id, level.version)
        .agg(
            F.array_compact(F.array(*conflict_exprs)).alias("conflicts"),
            F.max(level.parent_id or F.lit(None).cast("long")).alias("parent_id"),
            *[F.max(column).alias(column) for column in value_cols],
        )
    )
    latest = first_per_group(versions, [level.record_id], [F.desc(level.version)])
    return latest.select(*columns, "parent_id", "conflicts")


def build_record_index(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per level table record with its parent, version, end date, non-null count and conflicts."""
    indexes = [
        tables[name].select(
            F.lit(name).alias("level"),
            F.col(level.record_id).alias("record_id"),
            "parent_id",
            F.col(level.version).alias("version"),
            extract_date(level.end or F.lit(None)).alias("end_date"),
            F.size(
                F.array_remove(F.array(*map(F.isnull, level_columns(name))), True)
            ).alias("filled_columns"),
            "conflicts",
        )
        for name, level in LEVELS.items()
    ]
    return reduce(DataFrame.union, indexes)
