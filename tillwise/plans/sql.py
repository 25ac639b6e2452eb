"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries use the default dates and targets and favour clarity over performance. They share no
logic with the Spark implementation, so they serve as an independent check of its results.
"""

import re

DAILY = "sale_date = TIMESTAMP '2024-11-29'"
YTD = "sale_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-11-29'"

# `matches` joins each line to every price for its product. `lines` also keeps unmatched lines.
# The join can fan out, so use `lines` for revenue sums and distinct counts, but not line counts.
PRICED = """
matches AS (
    SELECT l.*, p.product_name, p.unit_price,
           l.quantity * p.unit_price::DECIMAL(38, 2) AS amount
    FROM till_lines l JOIN products p ON l.product_id = p.product_id
),
lines AS (
    SELECT l.*, l.sale_date::DATE AS sale_day, p.product_id IS NOT NULL AS matched,
           coalesce(l.quantity * p.unit_price::DECIMAL(38, 2), 0) AS amount
    FROM till_lines l LEFT JOIN products p ON l.product_id = p.product_id
)"""

KPI_AGGREGATES = """
    sum(amount) AS revenue,
    count(DISTINCT product_id) AS distinct_products,
    count(DISTINCT sales_code) AS distinct_sales,
    sum(amount)::DOUBLE / nullif(count(DISTINCT sales_code), 0) AS avg_ticket"""

PERIOD_KPIS = f"""{PRICED},
period_lines AS (
    SELECT 'daily' AS period, * FROM lines WHERE {DAILY} AND store_id IS NOT NULL
    UNION ALL
    SELECT 'ytd', * FROM lines WHERE {YTD} AND store_id IS NOT NULL
),
kpis AS (
    SELECT period, store_id, {KPI_AGGREGATES}
    FROM period_lines GROUP BY period, store_id HAVING bool_or(matched)
)"""

STORE_DAYS = f"""{PRICED},
store_days AS (
    SELECT store_id, sale_day, bool_or(matched) AS traded, {KPI_AGGREGATES}
    FROM lines WHERE store_id IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY store_id, sale_day
)"""

# Date spine from each listed store's first trading day through its last.
STORE_CALENDAR = f"""{STORE_DAYS},
every_day AS (
    SELECT store_id,
           unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM store_days JOIN stores USING (store_id) WHERE traded GROUP BY store_id
),
calendar AS (
    SELECT store_id, sale_day, coalesce(revenue, 0) AS revenue, traded IS NOT TRUE AS idle
    FROM every_day LEFT JOIN store_days USING (store_id, sale_day)
)"""


def loose(expr: str) -> str:
    """Return SQL that trims surrounding spaces from ``expr`` and lowercases its ASCII letters."""
    ascii_uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_uppercase.lower()}')"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, yielding null for unsupported formats."""
    date_pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d{4}/\d\d/\d\d"
    return f"""CASE WHEN regexp_full_match({expr}, '{date_pattern}') AND {expr} NOT LIKE '0000%'
                    THEN try_cast(replace({expr}, '/', '-') AS TIMESTAMP) END"""


def over(sql: str, **relations: str) -> str:
    """Replace table names in ``sql`` with the corresponding ``relations``."""
    return re.sub(
        rf"\b({'|'.join(relations)})\b", lambda match: relations[match[0]], sql
    )
