"""The analyses in plain DuckDB SQL: a second statement of their meaning, which the tests compare."""

from tillfold.plans.sql import ITEM_PERIODS
from tillfold.report.sql import (
    ENRICHED_LINES,
    KEYED_DISCOUNTS,
    LINE,
    RECEIPT,
    SAME_LINE,
    SAME_RECEIPT,
)

_LINE_CODES = f"(SELECT DISTINCT {LINE}, promo_code FROM {KEYED_DISCOUNTS} WHERE promo_code <> 'ROUND')"
_LINES_BY_CODE = (
    f"(SELECT l.*, promo_code FROM receipt_lines l JOIN {_LINE_CODES} d ON {SAME_LINE})"
)
_BASKETS = f"""
SELECT DISTINCT dense_rank() OVER (ORDER BY {RECEIPT}) AS basket, goods_code AS item
FROM receipt_lines WHERE goods_code IS NOT NULL AND line_qty > 0
"""

PROMO_SALES_CUBE = f"""
SELECT grouping(week_start, shop, mechanic)::INT AS rolled_up, week_start, shop, mechanic,
       coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales,
       coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount, count(DISTINCT receipt) AS receipts
FROM (SELECT *, date_trunc('week', oper_day)::DATE AS week_start, ({RECEIPT}) AS receipt FROM ({ENRICHED_LINES}))
GROUP BY CUBE (week_start, shop, mechanic)
HAVING count(*) > 0
"""

TOP_GOODS_PER_PROMO = f"""
SELECT promo_code, (row_number() OVER (code ORDER BY sales DESC, goods_code))::INT AS rank, goods_code, sales,
       if(sum(sales) OVER code > 0, sales::DOUBLE / (sum(sales) OVER code)::DOUBLE, 0) AS share
FROM (SELECT promo_code, goods_code, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales
      FROM {_LINES_BY_CODE} WHERE goods_code IS NOT NULL GROUP BY ALL)
WINDOW code AS (PARTITION BY promo_code)
QUALIFY rank <= 5
"""

STACKED_PROMO_ATTRIBUTION = f"""
WITH weights AS (
    SELECT {LINE}, promo_code, (sum(abs(discount_amount)) * 100)::HUGEINT AS weight
    FROM {KEYED_DISCOUNTS} WHERE promo_code <> 'ROUND' GROUP BY ALL HAVING weight > 0
), cuts AS (
    SELECT id, cents, promo_code, weight, coalesce(cents * weight // sum(weight) OVER (PARTITION BY id), 0) AS cut
    FROM (SELECT *, row_number() OVER () AS id, (coalesce(line_amount, 0)::DECIMAL(28,2) * 100)::HUGEINT AS cents
          FROM receipt_lines) l
    LEFT JOIN weights d ON {SAME_LINE}
), shares AS (
    SELECT promo_code, count(*) OVER line > 1 AS stacked,
           cut + if(row_number() OVER (line ORDER BY weight DESC, promo_code) = 1,
                    cents - sum(cut) OVER line, 0) AS share
    FROM cuts WINDOW line AS (PARTITION BY id)
)
SELECT promo_code, count(*) AS line_rows, count(*) FILTER (stacked) AS stacked_rows,
       (sum(share)::DECIMAL(30,0) * 0.01)::DECIMAL(28,2) AS attributed_sales
FROM shares GROUP BY promo_code
"""

PROMO_BASKET_HALO = f"""
WITH baskets AS (SELECT {RECEIPT}, sum(line_amount) AS total FROM receipt_lines WHERE line_amount > 0 GROUP BY ALL)
SELECT promo_code, count(*) AS receipts, sum(promoted)::DECIMAL(28,2) AS promo_sales,
       sum(total - promoted)::DECIMAL(28,2) AS other_sales, avg(total) AS avg_basket,
       avg(total) / (SELECT avg(total) FROM baskets) AS basket_index
FROM (SELECT {RECEIPT}, promo_code, sum(line_amount) AS promoted
      FROM {_LINES_BY_CODE} WHERE line_amount > 0 GROUP BY ALL) d
JOIN baskets l ON {SAME_RECEIPT}
GROUP BY promo_code
"""

PROMO_PLAN_VS_ACTUAL = f"""
SELECT *, if(qty > 0, sales::DOUBLE / qty::DOUBLE, NULL) AS actual_price,
       round(sales - qty * unit_cost, 2)::DECIMAL(28,2) AS margin
FROM (SELECT journal_id, item_id, planned_price, unit_cost, coalesce(sum(line_qty), 0)::DECIMAL(28,3) AS qty,
             coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales, count(DISTINCT shop) AS shops
      FROM (SELECT journal_id, item_id, max(promo_value) AS planned_price, max(promo_cost) AS unit_cost
            FROM promo_journal WHERE item_id IS NOT NULL GROUP BY ALL)
      LEFT JOIN {_LINES_BY_CODE} ON promo_code = journal_id AND goods_code = item_id
      GROUP BY ALL)
"""

PROMO_UPLIFT = f"""
WITH periods AS ({ITEM_PERIODS}), item_days AS (
    SELECT item_id, oper_day, coalesce(units, 0) AS units,
           NOT EXISTS (FROM periods p WHERE p.item_id = i.item_id AND oper_day BETWEEN first_day AND last_day)
               AS free
    FROM (SELECT * FROM (SELECT DISTINCT item_id FROM periods),
                        (SELECT DISTINCT oper_day FROM receipt_lines WHERE oper_day IS NOT NULL)) i
    LEFT JOIN (SELECT goods_code AS item_id, oper_day, sum(line_qty) AS units FROM receipt_lines GROUP BY ALL)
        USING (item_id, oper_day)
), phases AS (
    SELECT journal_id, item_id, if(oper_day BETWEEN first_day AND last_day, units, NULL) AS during,
           if(free AND first_day - oper_day BETWEEN 1 AND 28, units, NULL) AS before,
           if(free AND oper_day - last_day BETWEEN 1 AND 7, units, NULL) AS after
    FROM periods JOIN item_days USING (item_id)
)
SELECT journal_id, item_id, count(during)::INT AS promo_days, count(before)::INT AS base_days,
       count(after)::INT AS after_days, avg(during) AS promo_rate, avg(before) AS base_rate,
       avg(after) AS after_rate, if(base_rate > 0, promo_rate / base_rate, NULL) AS uplift
FROM phases
GROUP BY journal_id, item_id
HAVING promo_days > 0 AND base_days > 0
"""

PLACEMENT_UPLIFT = f"""
SELECT placement, count(*) AS items, sum(promo_rate * promo_days) AS promo_units,
       sum(base_rate * promo_days) AS base_units, if(base_units > 0, promo_units / base_units, NULL) AS uplift
FROM (SELECT DISTINCT journal_id, item_id, placement FROM promo_journal WHERE placement IS NOT NULL)
JOIN ({PROMO_UPLIFT}) USING (journal_id, item_id)
GROUP BY placement
"""

TICKET_REPEAT_PURCHASE = """
WITH visits AS (
    SELECT card_number, sale_time::DATE AS day, coalesce(bool_or(promo_code = 'TICKET'), false) AS used_ticket
    FROM line_discounts WHERE card_number IS NOT NULL AND sale_time IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('week', day)::DATE AS week_start, used_ticket, count(*) AS visits,
       count(*) FILTER (gap <= 14) AS returned, returned / count(*) AS return_rate,
       avg(gap) FILTER (gap <= 14) AS mean_days_to_return
FROM (SELECT *, lead(day) OVER (PARTITION BY card_number ORDER BY day) - day AS gap FROM visits)
WHERE day <= (SELECT max(day) - 14 FROM visits)
GROUP BY 1, 2
"""

PROMO_COHORT_RETENTION = """
WITH used AS (
    SELECT *, date_trunc('week', sale_time)::DATE AS week
    FROM line_discounts WHERE card_number IS NOT NULL AND sale_time IS NOT NULL
), firsts AS (
    SELECT card_number, week AS cohort_week, advert_type AS first_type FROM used
    QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY sale_time, discount_amount DESC, advert_type) = 1
)
SELECT cohort_week, first_type, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT card_number) AS active_cards, cohort_cards, active_cards / cohort_cards AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_week, first_type) AS cohort_cards FROM firsts)
JOIN used USING (card_number)
GROUP BY cohort_week, first_type, weeks_since, cohort_cards
"""

BASKET_PAIR_AFFINITY = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM ({_BASKETS}))
SELECT *, together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT basket) FROM items) / (baskets_a * baskets_b) AS lift
FROM (SELECT a.item AS goods_a, b.item AS goods_b, count(*) AS together, a.baskets AS baskets_a,
             b.baskets AS baskets_b
      FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
      GROUP BY ALL HAVING together >= 5)
"""

_EXTEND_ITEMSETS = """
SELECT basket, list_append(s.items, i.item) AS items, count(*) OVER (PARTITION BY s.items, i.item) AS baskets
FROM {sets} s JOIN members i USING (basket) WHERE i.item > s.items[-1]
QUALIFY count(*) OVER (PARTITION BY s.items, i.item) >= 20
"""

FREQUENT_BASKETS = f"""
WITH members AS ({_BASKETS}), singles AS (SELECT basket, [item] AS items FROM members),
     pairs AS ({_EXTEND_ITEMSETS.format(sets="singles")}), triples AS ({_EXTEND_ITEMSETS.format(sets="pairs")}),
     quadruples AS ({_EXTEND_ITEMSETS.format(sets="triples")})
SELECT DISTINCT array_to_string(items, ',') AS goods, len(items)::INT AS set_size, baskets
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
"""

GOODS_BASKET_RANK = f"""
WITH RECURSIVE items AS MATERIALIZED ({_BASKETS}), links AS MATERIALIZED (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM (SELECT a.item AS source, b.item AS target, count(*) AS weight
          FROM items a JOIN items b ON a.basket = b.basket AND a.item <> b.item GROUP BY ALL HAVING weight >= 2)
), nodes AS MATERIALIZED (
    SELECT item, count(source) AS neighbours, count(*) OVER () AS n
    FROM (SELECT DISTINCT item FROM items) LEFT JOIN links ON source = item GROUP BY item
), scores(step, item, neighbours, score) AS (
    SELECT 0, item, neighbours, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, item, neighbours, 0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0) + unlinked / n)
    FROM nodes
    JOIN (SELECT step, sum(if(neighbours = 0, score, 0)) AS unlinked FROM scores GROUP BY step) ON step < 20
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN links ON source = item GROUP BY ALL)
           ON target = item
)
SELECT item AS goods_code, neighbours, score FROM scores WHERE step = 20
"""

SHELF_PRICE_HISTORY = """
WITH days AS (
    SELECT shop, goods_code, oper_day, unit_price
    FROM receipt_lines
    WHERE shop IS NOT NULL AND goods_code IS NOT NULL AND oper_day IS NOT NULL AND line_qty > 0 AND unit_price > 0
    GROUP BY shop, goods_code, oper_day, unit_price
    QUALIFY row_number() OVER (PARTITION BY shop, goods_code, oper_day ORDER BY count(*) DESC, unit_price DESC) = 1
), changes AS (
    SELECT *, lag(unit_price) OVER article AS price_before,
           count(*) OVER (article ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS days_left
    FROM days
    WINDOW article AS (PARTITION BY shop, goods_code ORDER BY oper_day)
    QUALIFY price_before IS DISTINCT FROM unit_price
)
SELECT shop, goods_code, oper_day AS valid_from, lead(oper_day) OVER article - 1 AS valid_to, unit_price,
       price_before, (days_left - lead(days_left, 1, 0) OVER article)::INT AS days_seen
FROM changes
WINDOW article AS (PARTITION BY shop, goods_code ORDER BY oper_day)
"""

GOODS_ABC_CLASSES = """
SELECT goods_code, row_number() OVER falling AS rank, sales, discount,
       (sum(sales) OVER falling)::DOUBLE / (sum(sales) OVER ())::DOUBLE AS cumulative_share,
       CASE WHEN sum(sales) OVER falling - sales < 0.80 * sum(sales) OVER () THEN 'A'
            WHEN sum(sales) OVER falling - sales < 0.95 * sum(sales) OVER () THEN 'B' ELSE 'C' END AS abc_class,
       discount::DOUBLE / sales::DOUBLE AS discount_share
FROM (SELECT goods_code, sum(line_amount)::DECIMAL(28,2) AS sales,
             coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount
      FROM receipt_lines WHERE goods_code IS NOT NULL GROUP BY ALL HAVING sales > 0)
WINDOW falling AS (ORDER BY sales DESC, goods_code)
"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE barcodes AS (SELECT DISTINCT goods_code, bar_code FROM receipt_lines WHERE goods_code IS NOT NULL),
reached(goods_code, other) AS (
    SELECT DISTINCT goods_code, goods_code FROM barcodes
    UNION
    SELECT r.goods_code, b.goods_code
    FROM reached r
    JOIN barcodes a ON a.goods_code = r.other
    JOIN barcodes b ON a.bar_code = b.bar_code AND a.bar_code <> ''
)
SELECT goods_code, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

PROMO_SHARE_TREND = f"""
WITH days AS (
    SELECT shop, oper_day, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales,
           coalesce(sum(line_amount) FILTER (promoted), 0)::DECIMAL(28,2) AS promoted_sales,
           if(sales > 0, promoted_sales::DOUBLE / sales::DOUBLE, 0) AS share
    FROM (SELECT *, EXISTS (FROM {_LINE_CODES} d WHERE {SAME_LINE}) AS promoted FROM receipt_lines l)
    WHERE shop IS NOT NULL AND oper_day IS NOT NULL
    GROUP BY shop, oper_day
)
SELECT d.*, if(sum(w.sales) > 0, sum(w.promoted_sales)::DOUBLE / sum(w.sales)::DOUBLE, 0) AS share_7d,
       b.share AS share_week_before
FROM days d
JOIN days w ON w.shop = d.shop AND d.oper_day - w.oper_day BETWEEN 0 AND 6
LEFT JOIN days b ON b.shop = d.shop AND b.oper_day = d.oper_day - 7
GROUP BY ALL
"""

SHOP_DAY_DISCOUNT_OUTLIERS = """
WITH days AS (
    SELECT shop, oper_day, sum(line_amount)::DECIMAL(28,2) AS sales,
           coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount,
           discount::DOUBLE / sales::DOUBLE AS discount_share
    FROM receipt_lines WHERE shop IS NOT NULL AND oper_day IS NOT NULL GROUP BY shop, oper_day HAVING sales > 0
)
SELECT *, (discount_share - median_share) / mad AS score
FROM days
JOIN (SELECT shop, median(discount_share) AS median_share, mad(discount_share) AS mad
      FROM days GROUP BY shop HAVING count(*) >= 14) USING (shop)
WHERE mad > 0 AND abs(discount_share - median_share) > 5 * mad
"""

CATEGORY_SALES_BRIDGE = """
WITH weeks AS (
    SELECT goods_code, date_trunc('week', oper_day)::DATE AS week_start, (1000 * sum(line_qty))::HUGEINT AS q,
           (100 * sum(line_amount))::HUGEINT AS s, (100 * coalesce(sum(line_discount), 0))::HUGEINT AS d
    FROM receipt_lines
    WHERE goods_code IS NOT NULL AND oper_day IS NOT NULL AND line_amount IS NOT NULL AND line_qty > 0
    GROUP BY ALL
), articles AS (
    SELECT goods_code, week_start, s AS sales, s0 AS sales_before,
           sign(s0) * (abs(s0) * q // q0 + (2 * (abs(s0) * q % q0) >= q0)::INT) - s0 AS volume_effect,
           sign(d0) * (abs(d0) * q // q0 + (2 * (abs(d0) * q % q0) >= q0)::INT) - d AS discount_effect,
           s - s0 - volume_effect - discount_effect AS price_effect,
           CASE WHEN q0 IS NULL THEN s WHEN q IS NULL THEN -s0 END AS range_effect
    FROM weeks
    FULL JOIN (SELECT goods_code, week_start + 7 AS week_start, q AS q0, s AS s0, d AS d0 FROM weeks)
    USING (goods_code, week_start)
)
SELECT week_start, category, (coalesce(sum(COLUMNS('sales|effect')), 0)::BIGINT * 0.01)::DECIMAL(28,2)
FROM (SELECT week_start, category, sales, sales_before, volume_effect, price_effect, discount_effect, range_effect
      FROM articles LEFT JOIN goods_catalog USING (goods_code))
WHERE week_start IN (SELECT week_start FROM weeks) AND week_start IN (SELECT week_start + 7 FROM weeks)
GROUP BY ALL
"""

CARD_VALUE_SCORES = """
WITH latest AS (
    FROM receipt_lines QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY oper_day, shop, till, shift, receipt_no)
), holders AS (
    FROM receipt_cards WHERE card_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY oper_day, shop, till, shift, receipt_no ORDER BY scanned_at DESC, card_number DESC) = 1
), cards AS (
    SELECT card_number, count(DISTINCT (oper_day, shop, till, shift, receipt_no)) AS receipts,
           coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS spend,
           coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount,
           if(spend > 0, discount::DOUBLE / spend::DOUBLE, 0) AS discount_share,
           (DATE '2025-04-14' - max(oper_day))::INT AS recency_days
    FROM latest JOIN holders USING (oper_day, shop, till, shift, receipt_no)
    GROUP BY card_number
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY receipts) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM cards
"""
