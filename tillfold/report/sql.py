"""The report's tables in plain DuckDB SQL: a second statement of their meaning, which the tests compare."""

RECEIPT = "oper_day, shop, till, shift, receipt_no"
LINE = f"{RECEIPT}, line_no, goods_code"

# Discounts keyed like lines, and the condition on which a line `l` meets a discount `d`.
KEYED_DISCOUNTS = "(SELECT *, sale_time::DATE AS oper_day FROM line_discounts)"
SAME_LINE = " AND ".join(
    f"l.{key} IS NOT DISTINCT FROM d.{key}" for key in LINE.split(", ")
)
SAME_RECEIPT = " AND ".join(
    f"l.{key} IS NOT DISTINCT FROM d.{key}" for key in RECEIPT.split(", ")
)

ENRICHED_LINES = f"""
SELECT l.oper_day, l.shop, l.till, l.shift, l.receipt_no, l.fiscal_doc, l.receipt_amount, l.line_no,
       l.goods_code, l.line_qty, l.unit_price, l.line_discount, l.net_unit_price, l.line_amount,
       d.promo_code, d.promo_qty, n.promo_name, n.mechanic, n.product_name
FROM receipt_lines l
LEFT JOIN {KEYED_DISCOUNTS} d ON {SAME_LINE}
LEFT JOIN promo_dictionary n
       ON l.goods_code IS NOT DISTINCT FROM n.goods_code AND d.promo_code IS NOT DISTINCT FROM n.promo_code
WHERE n.promo_name IS DISTINCT FROM 'Rounding'
"""

ITEM_DAY_TOTALS = f"""
SELECT oper_day, shop, goods_code, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS item_sales,
       count(DISTINCT fiscal_doc) AS item_receipts,
       coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS item_discount,
       coalesce(sum(promo_qty), 0)::DECIMAL(28,3) AS item_qty
FROM ({ENRICHED_LINES})
WHERE oper_day IS NOT NULL AND shop IS NOT NULL AND goods_code IS NOT NULL
GROUP BY ALL
"""

PROMO_DAY_TOTALS = f"""
SELECT oper_day, shop, promo_name, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS promo_sales,
       count(DISTINCT fiscal_doc) AS promo_receipts
FROM ({ENRICHED_LINES})
WHERE oper_day IS NOT NULL AND shop IS NOT NULL AND promo_name IS NOT NULL
GROUP BY ALL
"""

SHOP_DAY_TOTALS = f"""
SELECT shop, oper_day, coalesce(sum(receipt_amount), 0)::DECIMAL(28,2) AS shop_sales,
       count(fiscal_doc) AS shop_receipts
FROM (SELECT * FROM ({ENRICHED_LINES})
      QUALIFY row_number() OVER (PARTITION BY fiscal_doc ORDER BY {RECEIPT}, line_no, receipt_amount) = 1)
WHERE shop IS NOT NULL AND oper_day IS NOT NULL
GROUP BY ALL
"""

_WITH_TOTALS = """
SELECT *,
       if(item_sales > 0, item_discount::DOUBLE / item_sales::DOUBLE, 0) AS discount_share,
       if(shop_sales > 0, promo_sales::DOUBLE / shop_sales::DOUBLE, 0) AS promo_share_of_shop,
       if(promo_sales > 0, item_sales::DOUBLE / promo_sales::DOUBLE, 0) AS item_share_of_promo,
       if(item_qty > 0, item_sales::DOUBLE / item_qty::DOUBLE, 0) AS avg_promo_price
FROM (
    SELECT oper_day, coalesce(shop, 0) AS shop, coalesce(till, 0) AS till, coalesce(shift, 0) AS shift,
           coalesce(receipt_no, 0) AS receipt_no, fiscal_doc, coalesce(receipt_amount, 0) AS receipt_amount,
           coalesce(line_no, 0) AS line_no, coalesce(goods_code, 0) AS goods_code,
           coalesce(line_qty, 0) AS line_qty, coalesce(unit_price, 0) AS unit_price,
           coalesce(line_discount, 0) AS line_discount, coalesce(net_unit_price, 0) AS net_unit_price,
           coalesce(line_amount, 0) AS line_amount, coalesce(promo_qty, 0) AS promo_qty,
           promo_name, mechanic, product_name, coalesce(item_discount, 0) AS item_discount,
           coalesce(item_sales, 0) AS item_sales, coalesce(item_receipts, 0) AS item_receipts,
           coalesce(item_qty, 0) AS item_qty, coalesce(promo_sales, 0) AS promo_sales,
           coalesce(promo_receipts, 0) AS promo_receipts, coalesce(shop_sales, 0) AS shop_sales,
           coalesce(shop_receipts, 0) AS shop_receipts
    FROM enriched
    LEFT JOIN items USING (oper_day, shop, goods_code)
    LEFT JOIN promotions USING (oper_day, shop, promo_name)
    LEFT JOIN shops USING (oper_day, shop)
)
"""

METRIC_LINES = f"""
WITH enriched AS ({ENRICHED_LINES}), items AS ({ITEM_DAY_TOTALS}), promotions AS ({PROMO_DAY_TOTALS}),
     shops AS ({SHOP_DAY_TOTALS})
{_WITH_TOTALS}
"""

CORRECTED_METRIC_LINES = f"""
WITH latest AS (
    FROM receipt_lines QUALIFY row_number() OVER (
        PARTITION BY {LINE} ORDER BY loaded_at DESC, line_amount DESC, line_discount DESC, line_qty DESC,
        fiscal_doc DESC, receipt_amount DESC, unit_price DESC, net_unit_price DESC) = 1
), named AS (
    SELECT d.*, n.promo_name, n.mechanic, n.product_name
    FROM {KEYED_DISCOUNTS} d
    LEFT JOIN promo_dictionary n ON d.goods_code IS NOT DISTINCT FROM n.goods_code AND d.promo_code = n.promo_code
    WHERE n.promo_name IS DISTINCT FROM 'Rounding'
), enriched AS (
    SELECT l.*, d.promo_qty, coalesce(d.promo_name, n.promo_name) AS promo_name,
           coalesce(d.mechanic, n.mechanic) AS mechanic, coalesce(d.product_name, n.product_name) AS product_name
    FROM latest l
    LEFT JOIN named d ON {SAME_LINE}
    LEFT JOIN (FROM promo_dictionary WHERE promo_code IS NULL AND promo_name IS DISTINCT FROM 'Rounding') n
           ON l.goods_code IS NOT DISTINCT FROM n.goods_code AND d.promo_code IS NOT DISTINCT FROM n.promo_code
), items AS (
    SELECT oper_day, shop, goods_code, sum(line_amount)::DECIMAL(28,2) AS item_sales,
           count(DISTINCT ({RECEIPT})) AS item_receipts, sum(line_discount)::DECIMAL(28,2) AS item_discount,
           sum(line_qty)::DECIMAL(28,3) AS item_qty
    FROM latest
    GROUP BY ALL
), promotions AS (
    SELECT oper_day, shop, promo_name, sum(line_amount)::DECIMAL(28,2) AS promo_sales,
           count(DISTINCT ({RECEIPT})) AS promo_receipts
    FROM (SELECT DISTINCT {LINE}, promo_name, line_amount FROM enriched)
    GROUP BY ALL
), shops AS (
    SELECT oper_day, shop, sum(receipt_amount)::DECIMAL(28,2) AS shop_sales, count(*) AS shop_receipts
    FROM (FROM latest QUALIFY row_number() OVER (PARTITION BY {RECEIPT} ORDER BY line_no, receipt_amount) = 1)
    GROUP BY ALL
)
{_WITH_TOTALS}
"""

DETAIL_REPORT = f"""
SELECT strftime(oper_day, '%d-%m-%Y') AS oper_day, shop, coalesce(promo_name, 'no promotion') AS promo_name,
       coalesce(mechanic, 'mechanic not given') AS mechanic, fiscal_doc, receipt_amount, goods_code,
       coalesce(product_name, 'product without promotion') AS product_name, line_qty, unit_price,
       line_discount, net_unit_price, line_amount, item_sales, item_receipts, item_qty, promo_sales,
       promo_receipts, shop_sales, shop_receipts, discount_share, promo_share_of_shop, item_share_of_promo,
       avg_promo_price
FROM ({METRIC_LINES})
"""

DISTINCT_SHOPS = f"""
SELECT DISTINCT coalesce(shop, 0) AS shop, left('Shop_' || coalesce(shop, 0), 31) AS shop_label
FROM ({ENRICHED_LINES})
"""

PROMO_SUMMARY = f"""
SELECT promo_name, mechanic, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales,
       count(DISTINCT [fiscal_doc]) AS receipts, coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount
FROM ({ENRICHED_LINES})
GROUP BY ALL
"""

PRODUCT_SUMMARY = f"""
SELECT product_name, sum(line_amount)::DECIMAL(28,2) AS sales, sum(promo_qty)::DECIMAL(28,3) AS qty,
       round_even(round(favg(avg_promo_price) * 100, 9), 0) / 100 AS mean_price,
       round_even(round(favg(discount_share) * 100, 9), 0) / 100 AS mean_discount_share
FROM ({METRIC_LINES})
GROUP BY ALL
"""

PROMO_SUMMARY_COUNTED_ONCE = f"""
WITH latest AS (
    SELECT * FROM receipt_lines
    QUALIFY row_number() OVER (
        PARTITION BY {LINE} ORDER BY loaded_at DESC, line_amount DESC, line_discount DESC, line_qty DESC) = 1
), named AS (
    SELECT DISTINCT {RECEIPT}, line_no, d.goods_code, promo_name
    FROM {KEYED_DISCOUNTS} d
    JOIN promo_dictionary n
      ON d.goods_code IS NOT DISTINCT FROM n.goods_code AND d.promo_code IS NOT DISTINCT FROM n.promo_code
    WHERE promo_name <> 'Rounding'
)
SELECT promo_name, count(*) AS lines,
       count(DISTINCT (l.oper_day, l.shop, l.till, l.shift, l.receipt_no)) AS receipts,
       coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales,
       coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount,
       coalesce(sum(line_qty), 0)::DECIMAL(28,3) AS qty,
       if(qty > 0, sales::DOUBLE / qty::DOUBLE, 0) AS avg_price
FROM latest l LEFT JOIN named d ON {SAME_LINE}
GROUP BY promo_name
"""

_RANKED_PROMOTIONS = f"""
SELECT promo_name, coalesce(sum(line_amount), 0)::DECIMAL(28,2) AS sales,
       count(DISTINCT [fiscal_doc]) AS receipts, coalesce(sum(line_discount), 0)::DECIMAL(28,2) AS discount
FROM ({ENRICHED_LINES})
WHERE promo_name IS DISTINCT FROM 'Ticket'
GROUP BY ALL
"""

PROMO_TURNOVER_SHARE = f"""
SELECT promo_name, sales, sales::DOUBLE / nullif(sum(sales) OVER (), 0)::DOUBLE AS share
FROM ({_RANKED_PROMOTIONS})
"""

TOP_PROMOS_BY_SHARE = f"""
SELECT (row_number() OVER (ORDER BY share DESC, promo_name))::INT AS rank, promo_name, sales, share
FROM ({PROMO_TURNOVER_SHARE})
QUALIFY rank <= 15
"""

TOP_PROMOS_BY_RECEIPTS = f"""
SELECT (row_number() OVER (ORDER BY receipts DESC, promo_name))::INT AS rank, promo_name, receipts
FROM ({_RANKED_PROMOTIONS})
QUALIFY rank <= 10
"""

TOP_PROMOS_BY_DISCOUNT = f"""
SELECT (row_number() OVER (ORDER BY discount DESC, promo_name))::INT AS rank, promo_name, discount
FROM ({_RANKED_PROMOTIONS})
QUALIFY rank <= 10
"""

TOP_ITEMS_BY_PRICE_RATIO = f"""
SELECT (row_number() OVER (ORDER BY price_ratio DESC, goods_code))::INT AS rank, goods_code, price_ratio
FROM (SELECT coalesce(l.goods_code, 0) AS goods_code,
             coalesce(sum(line_amount), 0)::DOUBLE / sum(unit_price)::DOUBLE AS price_ratio
      FROM receipt_lines l LEFT JOIN {KEYED_DISCOUNTS} d ON {SAME_LINE}
      WHERE promo_code IS DISTINCT FROM 'ROUND'
      GROUP BY 1
      HAVING sum(unit_price) <> 0)
QUALIFY rank <= 10
"""
