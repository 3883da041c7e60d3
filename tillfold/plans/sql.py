"""DuckDB SQL reference implementations of the calendar and schedule queries, used by the tests."""

_N_PLUS_ONE = r"coalesce(regexp_matches(description, '[0-9][[:space:]]*\+[[:space:]]*[0-9]'), false)"
_LIMITS = "if(qty_min > 0, qty_min, NULL) AS qty_min, if(qty_max > 0, qty_max, NULL) AS qty_max"

JOURNAL_PERIODS = """
SELECT journal_id, min(journal_from)::DATE AS first_day, max(journal_to)::DATE AS last_day
FROM promo_journal
GROUP BY journal_id
HAVING first_day <= last_day
"""

ITEM_PERIODS = f"""
SELECT DISTINCT item_id, journal_id, first_day, last_day
FROM promo_journal JOIN ({JOURNAL_PERIODS}) USING (journal_id)
WHERE item_id IS NOT NULL
"""

JOURNAL_ITEMS = """
SELECT DISTINCT project_id, from_date::DATE AS from_date, to_date::DATE AS to_date, buyer_group, channel,
       project_group, journal_id, item_name
FROM promo_journal
"""

ITEM_OFFER_TERMS = f"""
SELECT DISTINCT item_name,
       if({_N_PLUS_ONE}, description || coalesce(' ' || offer_name, ''), NULL) AS offer_text,
       if({_N_PLUS_ONE}, NULL, previous_price) AS previous_price, {_LIMITS}, promo_value
FROM promo_journal
"""

PROJECT_OVERVIEW = """
SELECT project_id, min(project_group) AS project_group, min(j.from_date)::DATE AS from_date,
       max(j.to_date)::DATE AS to_date, min(buyer_group) AS buyer_group, min(channel) AS channel,
       (min(j.from_date)::DATE - DATE '2025-04-29')::INT AS days_until_start,
       (max(j.to_date)::DATE - min(j.from_date)::DATE + 1)::INT AS duration_days,
       isodow(min(j.from_date))::INT AS start_weekday, count(DISTINCT item_name) AS item_count
FROM promo_journal j
GROUP BY project_id
"""

PROJECT_ITEMS = f"""
SELECT DISTINCT project_id, item_name, journal_from::DATE AS start_date,
       isodow(journal_from)::INT AS start_weekday, {_LIMITS}, description, promo_value,
       if({_N_PLUS_ONE}, description, previous_price::VARCHAR) AS previous,
       (SELECT coalesce(string_agg(DISTINCT placement, ', ' ORDER BY placement), '') FROM promo_journal p
        WHERE p.project_id = j.project_id AND p.item_name IS NOT DISTINCT FROM j.item_name) AS placements
FROM promo_journal j
"""

PROJECT_OUTLINE = """
SELECT row_number() OVER (ORDER BY project_id, from_date, to_date, buyer_group) AS outline_no, *
FROM (SELECT project_id, min(project_name) AS project_name, from_date::DATE AS from_date,
             to_date::DATE AS to_date, buyer_group, count(DISTINCT journal_id) AS journals
      FROM promo_journal
      GROUP BY ALL)
"""

DAILY_PROMO_LOAD = f"""
SELECT calendar_day::DATE AS calendar_day, channel, count(DISTINCT project_id) AS projects,
       count(DISTINCT journal_id) AS journals, count(DISTINCT item_id) AS items
FROM promo_journal
JOIN ({JOURNAL_PERIODS}) USING (journal_id)
JOIN generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(calendar_day)
  ON calendar_day BETWEEN first_day AND last_day
GROUP BY ALL
"""

OVERLAPPING_PROMOTIONS = f"""
WITH periods AS ({ITEM_PERIODS})
SELECT a.item_id, a.journal_id AS journal_a, b.journal_id AS journal_b,
       greatest(a.first_day, b.first_day) AS overlap_from, least(a.last_day, b.last_day) AS overlap_to,
       (overlap_to - overlap_from + 1)::INT AS overlap_days
FROM periods a JOIN periods b ON a.item_id = b.item_id AND a.journal_id < b.journal_id
WHERE a.first_day <= b.last_day AND b.first_day <= a.last_day
"""

ITEM_PROMO_SPELLS = f"""
WITH days AS (
    SELECT item_id, journal_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM ({ITEM_PERIODS})
), spells AS (
    SELECT item_id, min(day) AS spell_from, max(day) AS spell_to, count(DISTINCT day)::INT AS days,
           count(DISTINCT journal_id) AS journals
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY item_id ORDER BY day))::INT AS run FROM days)
    GROUP BY item_id, run
)
SELECT *, (spell_from - lag(spell_to) OVER (PARTITION BY item_id ORDER BY spell_from) - 1)::INT AS rest_days
FROM spells
"""
