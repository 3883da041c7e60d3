"""From lines, discounts and the dictionary to the fact table behind every report.

By default nothing is deduplicated: a line with n discounts or dictionary entries becomes n rows, each with the
line's full amounts. Null keys match each other, and text compares exactly.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.domain import DICTIONARY_KEY, DICTIONARY_NAME_COLUMNS, LINE_KEY
from tillfold.functions.dates import extract_date
from tillfold.functions.predicates import ascending, null_safe_not_in
from tillfold.operators.joins import join_lookup, join_null_safe
from tillfold.operators.ranking import first_per_group
from tillfold.report.placement import SPREAD, placed, same_line
from tillfold.report.rules import BY_NAME, ReportRules

# What the report takes from a line. Its other columns, such as tax and barcode, are technical.
REPORTED_LINE_COLUMNS = (
    "oper_day",
    "shop",
    "till",
    "shift",
    "receipt_no",
    "fiscal_doc",
    "receipt_amount",
    "line_no",
    "goods_code",
    "line_qty",
    "unit_price",
    "line_discount",
    "net_unit_price",
    "line_amount",
)
# Columns that only some readers add, and that then stay with their line or discount.
OPTIONAL_LINE_COLUMNS = ("line_extras", "recovered")
OPTIONAL_DISCOUNT_COLUMNS = ("discount_extras",)
# What makes one version of a line later than another, and then what breaks a tie.
_RECENCY_COLUMNS = (
    "loaded_at",
    "received_at",
    "file_id",
    "line_amount",
    "line_discount",
    "line_qty",
)
_UNCODED_NAMES = {name: f"_uncoded_{name}" for name in DICTIONARY_NAME_COLUMNS}


def align_discounts(discounts: DataFrame) -> DataFrame:
    """Key discounts like lines: those without an operating day take the date of their sale time."""
    if "oper_day" in discounts.columns:
        return discounts
    return discounts.withColumn("oper_day", extract_date("sale_time"))


def join_on_line_key(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two tables on the seven columns that identify a line."""
    return join_null_safe(left, right, LINE_KEY, how)


def attach_discounts(
    lines: DataFrame,
    discounts: DataFrame,
    columns: Collection[str] = ("promo_code", "promo_qty"),
) -> DataFrame:
    """Give each line the `columns` of each of its discounts, or nulls if it has none.

    Discounts without a line are lost, as are those given after midnight on the previous operating day;
    `tillfold.audits.discounts.lost_discounts` lists them.
    """
    return _fill_null_arrays(
        join_on_line_key(
            lines, align_discounts(discounts).select(*LINE_KEY, *columns), "left"
        )
    )


def attach_promo_names(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add promotion name, mechanic and product name by goods and promotion code; null without an entry."""
    return join_null_safe(
        rows,
        dictionary.select(*DICTIONARY_KEY, *DICTIONARY_NAME_COLUMNS),
        DICTIONARY_KEY,
        "left",
    )


def drop_promo_codes(rows: DataFrame) -> DataFrame:
    """Let the name alone stand for a promotion, so that codes which share a name become one."""
    return rows.drop("promo_code")


def filter_excluded_promotions(
    rows: DataFrame, rules: ReportRules = BY_NAME
) -> DataFrame:
    """Remove the rows of excluded promotions, even a line's only row. Unpromoted rows stay."""
    return rows.filter(null_safe_not_in(rules.promo_col, rules.excluded))


def exclude_from_rankings(rows: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Remove the rows of promotions that would crowd out the others in a ranking. Unpromoted rows stay."""
    return rows.filter(null_safe_not_in(rules.promo_col, rules.unranked))


def filter_promoted_rows(rows: DataFrame, rules: ReportRules = BY_NAME) -> DataFrame:
    """Keep the rows that have a promotion."""
    return rows.filter(F.col(rules.promo_col).isNotNull())


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Each line once, as it was last delivered; of several versions in that delivery, the greatest."""
    # A sort compares the first key's prefix before whole rows, so the most varied key leads.
    return first_per_group(lines, LINE_KEY[::-1], _latest_first_order(lines))


def attach_named_discounts(
    lines: DataFrame,
    discounts: DataFrame,
    dictionary: DataFrame,
    rules: ReportRules = BY_NAME,
) -> DataFrame:
    """The rows of `attach_discounts` followed by `attach_promo_names`, shuffling the lines only once.

    The dictionary grows with the assortment, so it meets the narrow discounts rather than the wide lines.
    Those then need only its few entries without a code, which name goods that are sold unpromoted.
    """
    named = _join_discount_names(discounts, dictionary, rules)
    rows = attach_discounts(
        lines, named, (*_discount_columns(discounts), *DICTIONARY_NAME_COLUMNS)
    )
    return _fill_null_code_names(
        join_null_safe(
            rows, _get_null_code_entries(dictionary, rules), DICTIONARY_KEY, "left"
        )
    )


def attach_promotions(
    lines: DataFrame,
    discounts: DataFrame,
    dictionary: DataFrame | None,
    rules: ReportRules = BY_NAME,
    line_columns: Collection[str] = REPORTED_LINE_COLUMNS,
) -> DataFrame:
    """Lines with their discounts and, given a dictionary, their names.

    If lines are to count once, each appears in its latest delivery only, and one that has none but excluded
    discounts is unpromoted.
    """
    lines = deduplicate_lines(lines) if rules.count_lines_once else lines
    lines = lines.select(
        *line_columns, *_existing_columns(lines, OPTIONAL_LINE_COLUMNS)
    )
    if dictionary is None:
        return attach_discounts(
            lines,
            _filter_joinable_promotions(discounts, rules),
            _discount_columns(discounts),
        )
    return attach_named_discounts(lines, discounts, dictionary, rules)


def attach_promotions_by_shop_day(
    lines: DataFrame,
    discounts: DataFrame,
    dictionary: DataFrame,
    rules: ReportRules = BY_NAME,
) -> DataFrame:
    """The rows of `attach_promotions`, `placed` by the same shuffle in which the lines meet their discounts.

    One shop's day goes through one task, which holds the discounts of one line at a time.
    """
    of_line = (*REPORTED_LINE_COLUMNS, *_existing_columns(lines, OPTIONAL_LINE_COLUMNS))
    of_discount = (*_discount_columns(discounts), *DICTIONARY_NAME_COLUMNS)
    named = align_discounts(_join_discount_names(discounts, dictionary, rules))
    named = named.select(
        *LINE_KEY, F.lit(0).alias("_side"), F.struct(*of_discount).alias("_discount")
    )
    both = placed(
        lines.withColumn("_side", F.lit(1)).unionByName(
            named, allowMissingColumns=True
        ),
        lines.count(),
    )
    if rules.count_lines_once:
        side_before = F.lag("_side", default=0).over(
            same_line().orderBy("_side", *_latest_first_order(lines))
        )
        both = both.withColumn("_side_before", side_before).filter(
            F.col("_side_before") == 0
        )
    # The frame ends before a row's own side, so only lines get a list, and a discount without a line is in none.
    earlier_side = (
        same_line().orderBy("_side").rangeBetween(Window.unboundedPreceding, -1)
    )
    met = both.withColumn(
        "_discounts", F.collect_list("_discount").over(earlier_side)
    ).filter(F.col("_side") == 1)
    rows = _fill_null_arrays(met.select(*of_line, F.inline_outer("_discounts"), SPREAD))
    return _fill_null_code_names(
        join_lookup(
            rows,
            _get_null_code_entries(dictionary, rules),
            DICTIONARY_KEY,
            LINE_KEY,
            "left",
        )
    )


def enrich(
    lines: DataFrame,
    discounts: DataFrame,
    dictionary: DataFrame | None,
    rules: ReportRules = BY_NAME,
    line_columns: Collection[str] = REPORTED_LINE_COLUMNS,
) -> DataFrame:
    """The rows of `attach_promotions` without those of excluded promotions."""
    return filter_excluded_promotions(
        attach_promotions(lines, discounts, dictionary, rules, line_columns), rules
    )


def _existing_columns(rows: DataFrame, columns: Collection[str]) -> list[str]:
    return [name for name in columns if name in rows.columns]


def _discount_columns(discounts: DataFrame) -> list[str]:
    return [
        "promo_code",
        "promo_qty",
        *_existing_columns(discounts, OPTIONAL_DISCOUNT_COLUMNS),
    ]


def _filter_joinable_promotions(promotions: DataFrame, rules: ReportRules) -> DataFrame:
    return (
        filter_excluded_promotions(promotions, rules)
        if rules.count_lines_once
        else promotions
    )


def _latest_first_order(lines: DataFrame) -> list[Column]:
    order = [
        name
        for name in dict.fromkeys((*_RECENCY_COLUMNS, *REPORTED_LINE_COLUMNS))
        if name not in LINE_KEY
    ]
    return [F.desc(name) for name in _existing_columns(lines, order)]


def _fill_null_arrays(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.coalesce(name, F.array())
            for name in _existing_columns(rows, OPTIONAL_DISCOUNT_COLUMNS)
        }
    )


def _join_discount_names(
    discounts: DataFrame, dictionary: DataFrame, rules: ReportRules
) -> DataFrame:
    return _filter_joinable_promotions(
        attach_promo_names(
            discounts, dictionary.filter(F.col("promo_code").isNotNull())
        ),
        rules,
    )


def _get_null_code_entries(dictionary: DataFrame, rules: ReportRules) -> DataFrame:
    uncoded = _filter_joinable_promotions(
        dictionary.filter(F.col("promo_code").isNull()), rules
    )
    return uncoded.select(*DICTIONARY_KEY, *DICTIONARY_NAME_COLUMNS).withColumnsRenamed(
        _UNCODED_NAMES
    )


def _fill_null_code_names(rows: DataFrame) -> DataFrame:
    names = {
        name: F.coalesce(name, uncoded) for name, uncoded in _UNCODED_NAMES.items()
    }
    return rows.withColumns(names).drop(*_UNCODED_NAMES.values())


def get_rows_for_totals(
    enriched: DataFrame, rules: ReportRules, per_promotion: bool = False
) -> DataFrame:
    """The rows that enter a total: all, or one per line (and promotion) if lines are to count once."""
    if not rules.count_lines_once:
        return enriched
    keys = (*LINE_KEY, rules.promo_col) if per_promotion else LINE_KEY
    others = [
        column
        for column in enriched.columns
        if column not in (*LINE_KEY, rules.promo_col)
    ]
    return first_per_group(enriched, keys, ascending(rules.promo_col, *others))
