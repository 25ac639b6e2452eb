"""Reference SQL for each streaming job's expected output after all input is processed."""

from tillwise.plans.sql import PRICED, STORE_DAYS

STREAM_DAILY_KPIS_SQL = f"""WITH {STORE_DAYS}
SELECT * EXCLUDE (traded) REPLACE (revenue::DOUBLE AS revenue) FROM store_days WHERE traded"""

STREAM_YEAR_RANKING_SQL = f"""WITH {STORE_DAYS},
years AS (
    SELECT year(sale_day)::INT AS sale_year, store_id, store_name, sum(revenue) AS earned
    FROM store_days JOIN stores USING (store_id) WHERE traded GROUP BY ALL
)
SELECT sale_year, store_id, store_name, earned::DOUBLE AS revenue,
       row_number() OVER (PARTITION BY sale_year ORDER BY earned DESC, store_id) AS position,
       (max(earned) OVER (PARTITION BY sale_year) - earned)::DOUBLE AS behind_leader
FROM years"""

STREAM_TARGET_ALERTS_SQL = f"""WITH {PRICED},
running AS (
    SELECT store_id, sale_day, received_at,
           sum(amount) OVER (PARTITION BY store_id, sale_day ORDER BY received_at) AS so_far
    FROM lines WHERE store_id IS NOT NULL AND sale_day IS NOT NULL
)
SELECT store_id, sale_day, min(received_at) AS reached_at,
       arg_min(so_far::DOUBLE, received_at) AS revenue_then
FROM running WHERE so_far >= 1000 GROUP BY ALL"""

STREAM_FIRST_COPIES_SQL = """
SELECT DISTINCT * EXCLUDE (received_at) FROM till_lines WHERE sales_code IS NOT NULL
UNION ALL
SELECT * EXCLUDE (received_at) FROM till_lines WHERE sales_code IS NULL"""

STREAM_SILENT_STORES_SQL = """
WITH gaps AS (
    SELECT store_id, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY store_id ORDER BY received_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM till_lines)))
               - epoch_us(received_at) AS micros
    FROM (SELECT DISTINCT store_id, received_at FROM till_lines JOIN stores USING (store_id))
)
SELECT store_id, silent_since, resumed_at, micros // 1000000 AS silent_seconds
FROM gaps WHERE micros > 72 * 3600 * 1000000::BIGINT"""

STREAM_RETURN_SPIKES_SQL = """
SELECT store_id, sale_date::DATE - back::INT AS window_start,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       (-sum(quantity) FILTER (quantity < 0))::BIGINT AS units_returned
FROM till_lines, range(7) days(back) WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2 HAVING units_returned >= 10 AND 5 * units_returned >= units_sold"""

STREAM_CORRECTION_MATCHES_SQL = """
SELECT correction_id, c.store_id, c.sales_code, count(received_at) AS recent_lines,
       coalesce(sum(quantity), 0)::BIGINT AS old_units, new_units, recent_lines = 0 AS needs_review
FROM (
    SELECT DISTINCT correction_id, store_id, sales_code, corrected_at,
           if(new_lines IS NULL, NULL,
              coalesce(list_sum([line.quantity FOR line IN new_lines]), 0))::BIGINT AS new_units
    FROM sale_corrections
) c LEFT JOIN till_lines l
    ON l.store_id = c.store_id AND l.sales_code = c.sales_code
    AND received_at BETWEEN corrected_at - INTERVAL 168 HOUR AND corrected_at + INTERVAL 24 HOUR
GROUP BY correction_id, c.store_id, c.sales_code, new_units"""
