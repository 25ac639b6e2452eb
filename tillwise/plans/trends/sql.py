"""SQL definitions of the KPIs over time."""

from tillwise.plans.sql import KPI_AGGREGATES, PRICED, STORE_CALENDAR, STORE_DAYS, YTD

KPI_BACKFILL_SQL = f"""WITH {PRICED},
daily AS (
    SELECT sale_day AS report_date, store_id, {KPI_AGGREGATES}
    FROM lines WHERE sale_date = sale_day GROUP BY 1, 2 HAVING bool_or(matched)
),
ytd AS (
    SELECT report_date, store_id, {KPI_AGGREGATES}
    FROM (SELECT report_date, store_id FROM daily) JOIN lines USING (store_id)
    WHERE sale_date BETWEEN date_trunc('year', report_date) AND report_date GROUP BY 1, 2
)
SELECT report_date, store_id,
       d.revenue::DOUBLE AS revenue_daily, d.distinct_products AS distinct_products_daily,
       d.avg_ticket AS avg_ticket_daily,
       y.revenue::DOUBLE AS revenue_ytd, y.distinct_products AS distinct_products_ytd,
       y.avg_ticket AS avg_ticket_ytd
FROM daily d JOIN ytd y USING (report_date, store_id)"""

KPI_ROLLUP_SQL = f"""WITH {PRICED},
grains(grain) AS (VALUES ('store_month'), ('store_year'), ('chain_month'), ('chain_year'))
SELECT grain, left(strftime(sale_date, '%Y-%m'), if(grain LIKE '%month', 7, 4)) AS span,
       if(grain LIKE 'store%', l.store_id, 'ALL') AS store_id,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT product_id) AS distinct_products,
       count(DISTINCT (l.store_id, sales_code)) FILTER (sales_code IS NOT NULL) AS distinct_sales,
       revenue / nullif(distinct_sales, 0) AS avg_ticket
FROM lines l, grains WHERE sale_date IS NOT NULL AND l.store_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING bool_or(matched)"""

ROLLING_STORE_KPIS_SQL = f"""WITH {STORE_DAYS}
SELECT d.store_id, d.sale_day, d.revenue::DOUBLE AS revenue,
       (sum(amount) FILTER (l.sale_day > d.sale_day - 7))::DOUBLE AS revenue_7d,
       sum(amount)::DOUBLE AS revenue_28d, count(DISTINCT product_id) AS distinct_products_28d,
       count(DISTINCT l.sale_day)::INT AS trading_days_28d
FROM store_days d JOIN lines l
    ON l.store_id = d.store_id AND l.sale_day BETWEEN d.sale_day - 27 AND d.sale_day
GROUP BY d.store_id, d.sale_day, d.revenue"""

YEAR_OVER_YEAR_KPIS_SQL = f"""WITH {PRICED},
stretches AS (
    SELECT *, {YTD} AS now,
           sale_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-11-29' AS before
    FROM lines WHERE store_id IS NOT NULL
),
sums AS (
    SELECT store_id,
           if(bool_or(now), if(bool_or(before), 'comparable', 'new'), 'lost') AS kind,
           coalesce(sum(amount) FILTER (now), 0) AS this_year,
           coalesce(sum(amount) FILTER (before), 0) AS last_year,
           count(DISTINCT sales_code) FILTER (now) AS distinct_sales,
           count(DISTINCT sales_code) FILTER (before) AS prior_sales
    FROM stretches WHERE now OR before GROUP BY store_id
)
SELECT store_id, kind, this_year::DOUBLE AS revenue, last_year::DOUBLE AS prior_revenue,
       distinct_sales, prior_sales,
       if(last_year > 0, (this_year - last_year)::DOUBLE / last_year::DOUBLE, NULL) AS growth,
       ((distinct_sales - prior_sales) * last_year)::DOUBLE / nullif(prior_sales, 0)
           AS volume_effect
FROM sums"""

TARGET_HIT_RATES_SQL = f"""WITH {STORE_DAYS},
judged AS (
    SELECT *, revenue >= 1000 AS on_revenue, distinct_products >= 4 AS on_diversity,
           revenue >= 500 * nullif(distinct_sales, 0) AS on_ticket
    FROM store_days WHERE traded
)
SELECT store_id, date_trunc('month', sale_day)::DATE AS sale_month, count(*)::INT AS trading_days,
       (count(*) FILTER (on_revenue))::INT AS revenue_days,
       (count(*) FILTER (on_diversity))::INT AS diversity_days,
       (count(*) FILTER (on_ticket))::INT AS ticket_days,
       (count(*) FILTER (on_revenue AND on_diversity AND on_ticket))::INT AS all_green_days,
       all_green_days / trading_days AS all_green_rate
FROM judged GROUP BY 1, 2"""

TARGET_MISS_STREAKS_SQL = f"""WITH {STORE_CALENDAR},
misses AS (
    SELECT *, sale_day - (row_number() OVER (PARTITION BY store_id ORDER BY sale_day))::INT AS run
    FROM calendar WHERE revenue < 1000
)
SELECT store_id, min(sale_day) AS start_day, max(sale_day) AS end_day, count(*)::INT AS streak_days,
       (count(*) FILTER (idle))::INT AS idle_days, sum(1000 - revenue)::DOUBLE AS shortfall
FROM misses GROUP BY store_id, run HAVING streak_days >= 7"""

ANNUAL_TARGET_DATES_SQL = f"""WITH {STORE_DAYS},
so_far AS (
    SELECT d.store_id, d.sale_day, sum(amount) AS earned, count(DISTINCT product_id) AS products
    FROM store_days d JOIN lines l
        ON l.store_id = d.store_id AND year(l.sale_day) = year(d.sale_day)
        AND l.sale_day <= d.sale_day
    GROUP BY 1, 2
)
SELECT store_id, year(sale_day)::INT AS sale_year, arg_max(earned::DOUBLE, sale_day) AS revenue,
       revenue / 1650000 AS attainment,
       min(sale_day) FILTER (earned >= 1650000) AS revenue_reached_on,
       max(products) AS distinct_products,
       min(sale_day) FILTER (products >= 120) AS products_reached_on
FROM so_far GROUP BY 1, 2"""

TARGET_PACING_SQL = f"""WITH {PRICED},
season AS (
    SELECT (sum(amount) FILTER (sale_date <= TIMESTAMP '2023-11-29'))::DOUBLE
               / nullif(sum(amount), 0)::DOUBLE AS earned_by_then
    FROM matches WHERE year(sale_date) = 2023
    HAVING count(DISTINCT month(sale_date)) = 12 AND min(sale_date) < TIMESTAMP '2023-01-08'
),
paced AS (
    SELECT store_id,
           (SELECT coalesce(sum(amount), 0)::DOUBLE FROM matches m
            WHERE m.store_id = s.store_id AND {YTD}) AS revenue,
           (SELECT coalesce(max(earned_by_then), 334 / 366) FROM season
            WHERE earned_by_then > 0 AND earned_by_then <= 1) AS due
    FROM stores s
)
SELECT store_id, revenue, due * 1650000 AS paced_target,
       if(revenue >= paced_target, 'green', 'red') AS status, revenue / due AS projected_revenue,
       greatest(1650000 - revenue, 0) / 32 AS needed_per_day
FROM paced"""

RANK_MOVEMENT_SQL = f"""WITH {STORE_DAYS},
weeks AS (
    SELECT date_trunc('week', sale_day)::DATE AS week_start, store_id, sum(revenue) AS revenue
    FROM store_days JOIN stores USING (store_id) WHERE traded GROUP BY 1, 2
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, store_id) AS position
    FROM weeks
)
SELECT r.week_start, r.store_id, r.revenue::DOUBLE AS revenue, r.position,
       p.position AS previous_position, p.position - r.position AS places_gained,
       min(r.position) OVER (PARTITION BY r.store_id ORDER BY r.week_start) AS best_position
FROM ranked r LEFT JOIN ranked p ON p.store_id = r.store_id AND p.week_start = r.week_start - 7"""

TICKET_DISTRIBUTION_SQL = f"""WITH {PRICED},
sales AS (
    SELECT store_id, sum(amount) AS ticket FROM lines
    WHERE {YTD} AND store_id IS NOT NULL AND sales_code IS NOT NULL GROUP BY store_id, sales_code
),
sorted AS (
    SELECT store_id, count(*) AS n, list(ticket::DOUBLE ORDER BY ticket) AS tickets,
           count(*) FILTER (ticket >= 500) AS on_target
    FROM sales GROUP BY store_id
)
SELECT store_id, n AS sale_count, tickets[1] AS min_ticket, tickets[(n + 3) // 4] AS p25,
       tickets[(n + 1) // 2] AS median, tickets[(9 * n + 9) // 10] AS p90, tickets[n] AS max_ticket,
       on_target / n AS share_on_target
FROM sorted"""

REVENUE_ANOMALIES_SQL = f"""WITH {STORE_DAYS},
days AS (
    SELECT store_id, sale_day, isodow(sale_day) AS weekday, revenue FROM store_days WHERE traded
),
medians AS (
    SELECT store_id, weekday, list(revenue ORDER BY revenue)[(count(*) + 1) // 2] AS usual
    FROM days GROUP BY ALL HAVING count(*) >= 8
),
spreads AS (
    SELECT store_id, weekday, usual,
           list_sort(list(abs(revenue - usual)))[(count(*) + 1) // 2] AS spread
    FROM days JOIN medians USING (store_id, weekday) GROUP BY ALL
)
SELECT store_id, sale_day, d.revenue::DOUBLE AS revenue, s.usual::DOUBLE AS usual,
       s.spread::DOUBLE AS spread, (d.revenue - s.usual)::DOUBLE / s.spread::DOUBLE AS score
FROM days d JOIN spreads s USING (store_id, weekday)
WHERE s.spread > 0 AND abs(d.revenue - s.usual) > 6 * s.spread"""

STORE_REVENUE_TREND_SQL = f"""WITH {STORE_CALENDAR},
points AS (SELECT *, sale_day - DATE '2023-01-01' AS x, revenue::DOUBLE AS y FROM calendar)
SELECT store_id, min(sale_day) AS first_day, count(*)::INT AS day_count,
       sum(revenue)::DOUBLE / count(*) AS mean_revenue, regr_slope(y, x) AS slope,
       if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM points GROUP BY store_id HAVING day_count >= 28"""
