"""Reference DuckDB queries that give the tests the expected output of the jobs that do not parse XML."""

from tillfold.plans.sql import (
    JOURNAL_ITEMS,
    PROJECT_ITEMS,
    PROJECT_OUTLINE,
    PROJECT_OVERVIEW,
)
from tillfold.report.sql import (
    ENRICHED_LINES,
    ITEM_DAY_TOTALS,
    KEYED_DISCOUNTS,
    METRIC_LINES,
    RECEIPT,
    SHOP_DAY_TOTALS,
    TOP_PROMOS_BY_DISCOUNT,
    TOP_PROMOS_BY_RECEIPTS,
    TOP_PROMOS_BY_SHARE,
)


def _with_load_filter(condition: str, query: str) -> str:
    """Wrap `query` so that it reads only the lines and discounts matching `condition`."""
    return f"""
    WITH receipt_lines AS (FROM main.receipt_lines WHERE {condition}),
         line_discounts AS (FROM main.line_discounts WHERE {condition})
    FROM ({query})
    """


SHOP_SPLIT_EXPORT = f"""
SELECT shop, left('Shop_' || shop, 31) AS shop_label, count(*) AS row_count, count(DISTINCT oper_day) AS days,
       sum(line_amount)::DECIMAL(28,2) AS sales, sum(line_discount)::DECIMAL(28,2) AS discount
FROM ({METRIC_LINES})
GROUP BY shop
"""

PROMO_SPLIT_EXPORT = f"""
SELECT promo_name, count(*) AS row_count, count(DISTINCT shop) AS shops, count(DISTINCT goods_code) AS goods,
       coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales
FROM ({ENRICHED_LINES})
WHERE promo_name IS NOT NULL AND (mechanic IN ('coupon', 'markdown')) IS NOT TRUE
GROUP BY promo_name
"""

JOURNAL_PROFILE = """
WITH described AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE promo_journal)
), filled AS (
    UNPIVOT (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE)),
                             NULL, COLUMNS(*)))
             FROM promo_journal)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT *, (SELECT count(*) FROM promo_journal) AS row_count,
       (count(*) OVER (PARTITION BY data_type))::INT AS columns_of_type
FROM described JOIN filled USING (column_name)
"""

_JOURNAL_ORDER = "recid, recid16, recid24, recid32, recid44, project_id, journal_id, item_name, placement"

JOURNAL_HEAD_SAMPLE = f"""
SELECT (row_number() OVER (ORDER BY {_JOURNAL_ORDER}) - 1)::INT AS sample_no, {_JOURNAL_ORDER},
       sample_no < 10 AS in_preview
FROM promo_journal
QUALIFY sample_no < 5000
"""

PROMO_CALENDAR_PUBLISH = f"""
SELECT project_id, from_date, days_until_start, item_count, journal_item_rows, item_rows, outline_rows
FROM ({PROJECT_OVERVIEW})
JOIN (SELECT project_id, count(*) AS journal_item_rows FROM ({JOURNAL_ITEMS}) GROUP BY ALL) USING (project_id)
JOIN (SELECT project_id, count(*) AS item_rows FROM ({PROJECT_ITEMS}) GROUP BY ALL) USING (project_id)
JOIN (SELECT project_id, count(*) AS outline_rows FROM ({PROJECT_OUTLINE}) GROUP BY ALL) USING (project_id)
"""

DICTIONARY_REFRESH_FROM_JOURNAL = """
SELECT goods_code, promo_code, coalesce(t.promo_name, s.promo_name) AS promo_name, mechanic,
       coalesce(t.product_name, s.product_name) AS product_name,
       CASE WHEN entries IS NULL THEN 'inserted'
            WHEN t.promo_name IS NULL AND s.promo_name IS NOT NULL
              OR t.product_name IS NULL AND s.product_name IS NOT NULL THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT goods_code, promo_code, min(promo_name) AS promo_name, min(mechanic) AS mechanic,
             min(product_name) AS product_name, count(*) AS entries
      FROM promo_dictionary GROUP BY ALL) t
FULL JOIN (SELECT item_id AS goods_code, journal_id AS promo_code, min(project_name) AS promo_name,
                  min(item_name) AS product_name
           FROM promo_journal WHERE item_id IS NOT NULL GROUP BY ALL) s USING (goods_code, promo_code)
"""

PUBLISH_SHOP_TABLES = f"""
SELECT shop, run_no, count(*) AS row_count, sum(line_amount)::DECIMAL(28,2) AS sales,
       min(oper_day) AS first_day, max(oper_day) AS last_day
FROM (SELECT *, if(oper_day >= DATE '2025-03-24', 2, 1) AS run_no FROM ({METRIC_LINES}))
GROUP BY shop, run_no
QUALIFY run_no = max(run_no) OVER (PARTITION BY shop)
"""

DAILY_REPORT_BACKFILL = f"""
SELECT oper_day, promo_name, mechanic, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales,
       count(DISTINCT [fiscal_doc]) AS receipts, coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount,
       if(oper_day < DATE '2025-03-17', 1, 2) AS attempt
FROM ({ENRICHED_LINES})
GROUP BY ALL
"""

DATED_SNAPSHOT_RERUN = """
SELECT run_stamp, oper_day, count(*) AS row_count, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales
FROM (SELECT '17_03_2025' AS run_stamp, * FROM receipt_lines WHERE loaded_at < DATE '2025-03-17'
      UNION ALL SELECT '14_04_2025', * FROM receipt_lines)
GROUP BY ALL
"""

LATE_DATA_TOTALS_REFRESH = f"""
WITH loads AS (
    SELECT oper_day, shop, loaded_at FROM receipt_lines
    UNION ALL SELECT oper_day, shop, loaded_at FROM {KEYED_DISCOUNTS}
)
SELECT * FROM ({ITEM_DAY_TOTALS})
JOIN (SELECT oper_day, shop, max(loaded_at) >= DATE '2025-04-07' AS refreshed FROM loads GROUP BY ALL)
    USING (oper_day, shop)
"""


def _sheet_summary_sql(
    title_expr: str, source_query: str, amount_column: str, group_by_clause: str = ""
) -> str:
    return f"""
    SELECT {title_expr} AS sheet, count(*) AS row_count, coalesce(sum(filled), 0)::BIGINT AS filled,
           coalesce(sum({amount_column}), 0)::DECIMAL(38,2) AS total
    FROM (SELECT *, list_count([UNPACK(nullif(COLUMNS(*)::VARCHAR, ''))]) AS filled FROM ({source_query})) {group_by_clause}
    """


_RELEASED_SHEETS = f"""
SELECT (SELECT count(*) FROM receipt_lines) AS lines_read, * FROM (
    {_sheet_summary_sql("'Все магазины'", METRIC_LINES, "line_amount")}
    UNION ALL {_sheet_summary_sql("left('Магазин_' || shop, 31)", METRIC_LINES, "line_amount", "GROUP BY shop")}
    UNION ALL {_sheet_summary_sql("'top_promos_by_share'", TOP_PROMOS_BY_SHARE, "sales")}
    UNION ALL {_sheet_summary_sql("'top_promos_by_receipts'", TOP_PROMOS_BY_RECEIPTS, "receipts")}
    UNION ALL {_sheet_summary_sql("'top_promos_by_discount'", TOP_PROMOS_BY_DISCOUNT, "discount")})
"""

SHOP_REPORT_RELEASE = f"""
SELECT after_run, sheet, visible_run, lines_read, row_count, filled, total
FROM (SELECT 1 AS visible_run, * FROM ({_with_load_filter("loaded_at < '2025-03-17'", _RELEASED_SHEETS)})
      UNION ALL SELECT 3, * FROM ({_RELEASED_SHEETS}))
JOIN (VALUES (1, 1), (2, 1), (3, 3)) runs (after_run, visible_run) USING (visible_run)
"""

_FIRST_RUN_FILTER = "loaded_at >= '2025-03-17' AND loaded_at < '2025-04-07'"

SHOP_TOTALS_RESTATEMENT = f"""
WITH states AS (
    SELECT 1 AS run_no, * FROM ({_with_load_filter(_FIRST_RUN_FILTER, SHOP_DAY_TOTALS)})
    UNION ALL SELECT 2, * FROM ({_with_load_filter("loaded_at >= '2025-03-17'", SHOP_DAY_TOTALS)})
    UNION ALL SELECT 3, * FROM ({SHOP_DAY_TOTALS})
), earlier AS (
    SELECT run_no + 1 AS run_no, shop, oper_day, shop_sales AS sales_before, shop_receipts AS receipts_before
    FROM states WHERE run_no < 3
), inputs AS (
    SELECT DISTINCT if(loaded_at < '2025-03-17', 3, if(loaded_at < '2025-04-07', 1, 2)) AS run_no, shop, oper_day,
           true AS direct
    FROM (SELECT shop, oper_day, loaded_at FROM receipt_lines
          UNION ALL SELECT shop, oper_day, loaded_at FROM {KEYED_DISCOUNTS})
)
SELECT run_no, shop, oper_day, if(sales_before IS NULL, 'insert', if(shop_sales IS NULL, 'delete', 'update')) AS change,
       shop_sales, shop_receipts, sales_before, receipts_before, direct IS NULL AS indirect
FROM (FROM states FULL JOIN earlier USING (run_no, shop, oper_day)) LEFT JOIN inputs USING (run_no, shop, oper_day)
WHERE shop_sales IS DISTINCT FROM sales_before OR shop_receipts IS DISTINCT FROM receipts_before
"""

COLOCATED_ENRICHED_LINES = ENRICHED_LINES

PROMO_PERIOD_SUMMARY = f"""
WITH lines AS (SELECT *, date_trunc('week', oper_day)::DATE AS monday FROM ({ENRICHED_LINES}))
SELECT period, from_day, promo_name, mechanic, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales,
       count(DISTINCT [fiscal_doc]) AS receipts, coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount
FROM (SELECT 'week' AS period, monday AS from_day, * FROM lines
      UNION ALL SELECT 'four_weeks', monday - unnest([0, 7, 14, 21]), * FROM lines
      UNION ALL SELECT 'month', date_trunc('month', oper_day)::DATE, * FROM lines
      UNION ALL SELECT 'all', NULL, * FROM lines)
WHERE period = 'all' OR oper_day IS NOT NULL
GROUP BY ALL
"""


def _visible_rows_sql(relation: str, moment: str) -> str:
    """Return SQL for each receipt's latest delivery before `moment`, plus all earlier rows with a null in the key."""
    return f"""
    FROM {relation} WHERE loaded_at < '{moment}'
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY {RECEIPT}) OR {RECEIPT.replace(",", " IS NULL OR")} IS NULL
    """


def _as_of_report_sql(moment: str) -> str:
    discounts_subquery = (
        "(SELECT *, sale_time::DATE AS oper_day FROM main.line_discounts)"
    )
    return f"""(
    WITH receipt_lines AS ({_visible_rows_sql("main.receipt_lines", moment)}),
         line_discounts AS (SELECT * EXCLUDE (oper_day) FROM ({_visible_rows_sql(discounts_subquery, moment)}))
    SELECT DATE '{moment}' AS as_of, oper_day, shop, count(*) FILTER (kind = 'shown') AS line_rows,
           count(*) FILTER (kind = 'stored') AS stored_rows, count(*) FILTER (kind = 'reported') AS report_rows,
           coalesce(sum(line_amount) FILTER (kind = 'reported'), 0)::DECIMAL(28,2) AS sales
    FROM (SELECT 'shown' AS kind, * FROM receipt_lines
          UNION ALL SELECT 'stored', * FROM ({_visible_rows_sql("main.receipt_lines", "2025-03-31")})
          UNION ALL SELECT 'stored', * FROM main.receipt_lines WHERE loaded_at >= '2025-03-31'
          UNION ALL BY NAME SELECT 'reported' AS kind, * FROM ({ENRICHED_LINES}))
    GROUP BY ALL
    HAVING line_rows > 0)"""


HISTORY_AS_OF_REPORT = " UNION ALL ".join(
    map(_as_of_report_sql, ("2025-03-31", "2025-04-07", "2025-05-01"))
)

DORMANT_CARD_ERASURE = r"""
WITH stored AS (
    SELECT 'line_discounts' AS store, loaded_at AS arrived, [card_number] AS cards, NULL AS size FROM line_discounts
    UNION ALL SELECT 'receipt_cards', loaded_at, [card_number], NULL FROM receipt_cards
    UNION ALL SELECT 'discount_feed', received_at,
                     [quoted[2:-2] FOR quoted IN regexp_extract_all(
                         xml_text, '(?:^|[^\w.:-])card-number\s*=\s*("[^"]*"|''[^'']*'')', 1)],
                     strlen(xml_text)
    FROM discount_feed
), mentions AS (
    SELECT *, max(arrived) OVER (PARTITION BY card) < '2025-04-21' AS dormant
    FROM (SELECT store, arrived, unnest(cards) AS card FROM stored)
    WHERE card <> ''
), uses AS (
    SELECT store, arrived::DATE AS load_day, count(*) FILTER (dormant) AS gone,
           sum(strlen(card)) FILTER (dormant) AS bytes_gone, count(*) FILTER (NOT dormant) AS kept,
           count(DISTINCT card) FILTER (NOT dormant) AS kept_cards
    FROM mentions GROUP BY ALL
)
SELECT store, load_day, coalesce(gone, 0) AS erased, held - if(store = 'receipt_cards', erased, 0) AS row_count,
       coalesce(kept, 0) AS mentions, coalesce(kept_cards, 0) AS cards,
       (size - coalesce(bytes_gone, 0))::BIGINT AS text_bytes
FROM (SELECT store, arrived::DATE AS load_day, count(*) AS held, sum(size) AS size FROM stored GROUP BY ALL)
LEFT JOIN uses USING (store, load_day)
"""
