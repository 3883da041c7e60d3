"""The audits in plain DuckDB SQL: a second statement of their meaning, which the tests compare."""

from tillfold.plans.sql import JOURNAL_PERIODS
from tillfold.report.sql import KEYED_DISCOUNTS, LINE, RECEIPT, SAME_LINE

RECEIPT_RECONCILIATION = f"""
SELECT {RECEIPT}, loaded_at, count(*) AS line_rows, max(receipt_amount) AS header_amount,
       coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS lines_amount, max(receipt_discount) AS header_discount,
       coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS lines_discount
FROM receipt_lines
GROUP BY ALL
HAVING header_amount IS DISTINCT FROM lines_amount OR header_discount IS DISTINCT FROM lines_discount
"""

FISCAL_NUMBER_REUSE = f"""
SELECT fiscal_doc, count(*) AS receipts, count(DISTINCT shop) AS shops, count(DISTINCT oper_day) AS days,
       (sum(amount) FILTER (place > 1))::DECIMAL(28,2) AS lost_sales
FROM (SELECT fiscal_doc, {RECEIPT}, coalesce(max(receipt_amount), 0) AS amount,
             row_number() OVER (PARTITION BY fiscal_doc ORDER BY {RECEIPT}) AS place
      FROM receipt_lines
      WHERE fiscal_doc IS NOT NULL
      GROUP BY fiscal_doc, {RECEIPT})
GROUP BY fiscal_doc
HAVING receipts > 1
"""

RECEIPT_NUMBER_GAPS = """
SELECT shop, till, shift, before + 1 AS gap_from, receipt_no - 1 AS gap_to, receipt_no - before - 1 AS missing
FROM (SELECT *, lag(receipt_no) OVER (PARTITION BY shop, till, shift ORDER BY receipt_no) AS before
      FROM receipt_lines
      WHERE shop IS NOT NULL AND till IS NOT NULL AND shift IS NOT NULL)
WHERE receipt_no > before + 1
"""

DELIVERY_LATENESS = f"""
SELECT shop, days_late, count(*) AS receipts, count(*) FILTER (loads > 1) AS redelivered, arrived_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY shop ORDER BY days_late) AS arrived_share
      FROM (SELECT shop, (min(loaded_at)::DATE - oper_day)::INT AS days_late,
                   count(DISTINCT loaded_at) AS loads
            FROM receipt_lines WHERE oper_day IS NOT NULL GROUP BY {RECEIPT}))
GROUP BY ALL
"""

DISCOUNT_RECONCILIATION = f"""
SELECT coalesce(l.oper_day, d.oper_day) AS oper_day, coalesce(l.shop, d.shop) AS shop, count(*) AS lines,
       count(*) FILTER (coalesce(l.amount, 0) <> coalesce(d.amount, 0)) AS differing_lines,
       coalesce(sum(l.amount), 0)::DECIMAL(28,2) AS shown,
       coalesce(sum(d.amount), 0)::DECIMAL(28,2) AS explained,
       sum(abs(coalesce(l.amount, 0) - coalesce(d.amount, 0)))::DECIMAL(28,2) AS absolute_gap
FROM (SELECT {LINE}, sum(line_discount) AS amount FROM receipt_lines GROUP BY ALL) l
FULL JOIN (SELECT {LINE}, sum(discount_amount) AS amount FROM {KEYED_DISCOUNTS} GROUP BY ALL) d ON {SAME_LINE}
GROUP BY 1, 2
"""

_SAME_RECEIPT_NUMBER = "[l.shop, l.till, l.shift, l.receipt_no] IS NOT DISTINCT FROM [d.shop, d.till, d.shift, d.receipt_no]"

LOST_DISCOUNTS = f"""
SELECT sale_time, shop, till, shift, receipt_no, line_no, goods_code, promo_code, discount_amount,
       CASE WHEN EXISTS (FROM receipt_lines l WHERE {_SAME_RECEIPT_NUMBER} AND l.oper_day = d.oper_day - 1
                         AND [l.line_no, l.goods_code] IS NOT DISTINCT FROM [d.line_no, d.goods_code])
                 THEN 'after_midnight'
            WHEN EXISTS (FROM receipt_lines l WHERE {_SAME_RECEIPT_NUMBER} AND d.oper_day - l.oper_day IN (0, 1))
                 THEN 'line_missing'
            ELSE 'receipt_missing' END AS reason
FROM (SELECT d.* FROM {KEYED_DISCOUNTS} d ANTI JOIN receipt_lines l ON {SAME_LINE}) d
"""

DICTIONARY_COVERAGE = """
SELECT u.goods_code, u.promo_code, count(n.promo_code) AS entries,
       CASE WHEN entries = 0 THEN 'missing'
            WHEN count(DISTINCT [promo_name, mechanic, product_name]) = 1 THEN 'repeated'
            ELSE 'conflicting' END AS status,
       EXISTS (FROM promo_dictionary k WHERE k.promo_code = u.promo_code) AS code_known, discount_rows, discount
FROM (SELECT goods_code, promo_code, count(*) AS discount_rows,
             coalesce(sum(discount_amount), 0)::DECIMAL(28,2) AS discount
      FROM line_discounts WHERE promo_code IS NOT NULL GROUP BY ALL) u
LEFT JOIN promo_dictionary n ON u.goods_code IS NOT DISTINCT FROM n.goods_code AND u.promo_code = n.promo_code
GROUP BY u.goods_code, u.promo_code, discount_rows, discount
HAVING entries <> 1
"""

# DuckDB's levenshtein counts bytes, so one edit is spelled out with a wildcard at each code point.
PRODUCT_NAME_NEAR_DUPLICATES = r"""
WITH names AS (
    SELECT DISTINCT product_name AS name,
           trim(regexp_replace(lower(nfc_normalize(product_name)), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) AS form
    FROM promo_dictionary
    WHERE form <> ''
), patterns AS (
    SELECT name, form, left(form, place) AS before, substr(form, place + 1 + skipped) AS after
    FROM names, unnest(range(length(form) + 1)) places(place), unnest([0, 1]) edits(skipped)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, (a.form <> b.form)::INT AS distance
FROM patterns a JOIN patterns b USING (before, after)
WHERE a.name < b.name
"""

DISCOUNTS_OUTSIDE_PLAN = f"""
SELECT promo_code, shop,
       CASE WHEN promo_code NOT IN (SELECT journal_id FROM promo_journal) THEN 'unknown_journal'
            WHEN i.item_id IS NULL THEN 'unlisted_goods'
            WHEN (sale_time::DATE BETWEEN first_day AND last_day) IS NOT TRUE THEN 'outside_period'
            WHEN qty_min > 0 AND abs(promo_qty) < qty_min THEN 'below_minimum'
            WHEN qty_max > 0 AND abs(promo_qty) > qty_max THEN 'above_maximum' END AS reason,
       count(*) AS discount_rows, coalesce(sum(discount_amount), 0)::DECIMAL(28,2) AS discount
FROM line_discounts
LEFT JOIN ({JOURNAL_PERIODS}) p ON p.journal_id = promo_code
LEFT JOIN (SELECT journal_id, item_id, max(qty_min) AS qty_min, max(qty_max) AS qty_max
           FROM promo_journal GROUP BY ALL) i ON i.journal_id = promo_code AND i.item_id = goods_code
WHERE promo_code NOT IN ('ROUND', 'TICKET', 'MARKDOWN')
GROUP BY 1, 2, 3
HAVING reason IS NOT NULL
"""

MISSED_PROMO_DISCOUNTS = """
WITH released AS (SELECT * FROM promo_journal WHERE posted5 IS DISTINCT FROM 0)
SELECT journal_id, shop, card_only, count(*) AS entitled_lines, count(*) FILTER (missed) AS missed_lines,
       coalesce(sum(line_amount) FILTER (missed), 0)::DECIMAL(28,2) AS missed_sales
FROM (SELECT journal_id, item_id, max(qty_min) AS qty_min, max(qty_max) AS qty_max FROM released GROUP BY ALL)
JOIN (SELECT journal_id, min(journal_from)::DATE AS first_day, max(journal_to)::DATE AS last_day,
             bool_or(journalnameid IS NOT DISTINCT FROM 'CARD') AS card_only
      FROM released GROUP BY ALL) USING (journal_id)
JOIN (SELECT *, coalesce(line_discount, 0) = 0 AS missed FROM receipt_lines) l
  ON goods_code = item_id AND oper_day BETWEEN first_day AND last_day
WHERE line_qty > 0 AND (line_qty < qty_min OR qty_max > 0 AND line_qty > qty_max) IS NOT TRUE
  AND (NOT card_only OR EXISTS (
      FROM receipt_cards c WHERE c.card_number IS NOT NULL AND c.oper_day = l.oper_day AND c.shop = l.shop
                             AND c.till = l.till AND c.shift = l.shift AND c.receipt_no = l.receipt_no))
GROUP BY journal_id, shop, card_only
HAVING missed_lines > 0
"""

MISTYPED_PROMO_CODES = """
WITH known AS (
    SELECT journal_id AS code FROM promo_journal UNION SELECT unnest(['ROUND', 'TICKET', 'MARKDOWN'])
)
SELECT promo_code,
       (SELECT min(code) FROM known WHERE upper(trim(code, ' ')) = upper(trim(promo_code, ' ')))
           AS intended_code,
       discount_rows, discount
FROM (SELECT promo_code, count(*) AS discount_rows,
             coalesce(sum(discount_amount), 0)::DECIMAL(28,2) AS discount
      FROM line_discounts WHERE promo_code NOT IN (FROM known) GROUP BY promo_code)
WHERE upper(trim(promo_code, ' ')) IN (SELECT upper(trim(code, ' ')) FROM known)
"""

PREVIOUS_PRICE_CHECK = """
SELECT journal_id, item_id, start_date, claimed_price, min(unit_price) AS lowest_price,
       max(unit_price) AS highest_price, first(unit_price ORDER BY oper_day DESC, unit_price DESC) AS last_price,
       claimed_price > highest_price AS inflated
FROM (SELECT journal_id, item_id, max(previous_price) AS claimed_price FROM promo_journal GROUP BY ALL)
JOIN (SELECT journal_id, min(journal_from)::DATE AS start_date FROM promo_journal GROUP BY ALL) USING (journal_id)
JOIN receipt_lines ON goods_code = item_id AND start_date - oper_day BETWEEN 1 AND 30
WHERE claimed_price IS NOT NULL AND line_qty > 0 AND unit_price > 0
GROUP BY journal_id, item_id, start_date, claimed_price
"""
