"""DuckDB reference query for the only model expressible in plain SQL. The tests compare against it."""

PRICE_ELASTICITY = """
WITH days AS (
    SELECT goods_code, (sum(line_qty) * 1000)::HUGEINT AS thousandths,
           ((sum(line_amount) * 200000)::HUGEINT + thousandths) // (2 * thousandths) AS cents
    FROM receipt_lines
    WHERE goods_code IS NOT NULL AND oper_day IS NOT NULL AND line_qty > 0 AND line_amount > 0
    GROUP BY goods_code, oper_day
    HAVING cents > 0
), fits AS (
    SELECT goods_code, count(*)::INT AS days, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
           if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
    FROM (SELECT *, ln(thousandths / 1000) AS y, ln(cents / 100) AS x FROM days)
    GROUP BY goods_code
    HAVING count(*) >= 14 AND max(cents) * 100 >= min(cents) * 105
)
SELECT goods_code, days, if(abs(elasticity) <= 1e-9, 0, elasticity) AS elasticity,
       if(abs(intercept) <= 1e-9, 0, intercept) AS intercept, if(r_squared <= 1e-9, 0, r_squared) AS r_squared
FROM fits
"""
