"""SQL definitions of the audits."""

from tillwise.plans.sql import DAILY, PRICED, YTD, loose, over
from tillwise.plans.upkeep.sql import (
    PRODUCT_LIST_UPSERT_SQL,
    SALE_CORRECTIONS_MERGE_SQL,
)
from tillwise.sources.schemas import TABLE_SCHEMAS

# One row per line, with revenue summed over all matching product rows.
_LINE_AMOUNTS_CTE = """
valued AS (
    SELECT l.*, coalesce(l.quantity * (
        SELECT sum(unit_price) FROM products p WHERE p.product_id = l.product_id), 0) AS amount
    FROM till_lines l
)"""


def _column_profile_sql(table: str, column: str) -> str:
    is_text = TABLE_SCHEMAS[table][column] == "string"
    is_padded = (
        f"{column} = '' OR {column} LIKE ' %' OR {column} LIKE '% '"
        if is_text
        else "false"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) n FROM {table} GROUP BY {column}))
           AS top_count,
       count(*) FILTER ({is_padded}) AS padded_count
FROM {table}"""


INPUT_PROFILE_SQL = "\nUNION ALL".join(
    _column_profile_sql(table, column)
    for table in ("till_lines", "products", "stores", "recipients")
    for column in TABLE_SCHEMAS[table]
)

UNMATCHED_KEYS_SQL = f"""
WITH used AS (
    SELECT 'store' AS kind, store_id AS id_value, quantity, sale_date FROM till_lines
    UNION ALL
    SELECT 'product', product_id, quantity, sale_date FROM till_lines
),
listed AS (
    SELECT 'store' AS kind, store_id AS id_value FROM stores
    UNION
    SELECT 'product', product_id FROM products
),
unlisted AS (
    SELECT kind, id_value, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           min(sale_date) AS first_seen, max(sale_date) AS last_seen
    FROM used ANTI JOIN listed USING (kind, id_value) WHERE id_value IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT min(l.id_value) FROM listed l
           WHERE l.kind = u.kind AND {loose("l.id_value")} = {loose("u.id_value")}) AS suggestion
FROM unlisted u"""

REPEATED_LINES_AUDIT_SQL = f"""WITH {_LINE_AMOUNTS_CTE}
SELECT sales_code, sale_date, store_id, product_id, quantity, count(*) AS copies,
       count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received,
       (sum(amount) - min(amount))::DOUBLE AS excess_revenue
FROM valued WHERE sales_code IS NOT NULL GROUP BY ALL HAVING copies > 1"""

SALE_CODE_CONFLICTS_SQL = """
SELECT sales_code, count(DISTINCT store_id) AS store_count,
       count(DISTINCT sale_date::DATE) AS day_count,
       min(sale_date)::DATE AS first_day, max(sale_date)::DATE AS last_day, count(*) AS line_count
FROM till_lines WHERE sales_code IS NOT NULL
GROUP BY sales_code HAVING store_count > 1 OR day_count > 1"""

REVENUE_RECONCILIATION_SQL = f"""WITH {PRICED}, {_LINE_AMOUNTS_CTE},
sorted AS (
    SELECT quantity, amount, CASE
        WHEN store_id IS NULL THEN 'no_store'
        WHEN NOT EXISTS (FROM products p WHERE p.product_id = v.product_id) THEN 'unknown_product'
        WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unlisted_store'
        WHEN store_id NOT IN (SELECT store_id FROM recipients WHERE store_id <> 'BOARD')
            THEN 'unmanaged_store'
        WHEN store_id IN (SELECT store_id FROM matches WHERE {DAILY}) THEN 'reported'
        ELSE 'idle_store' END AS bucket
    FROM valued v WHERE {YTD}
)
SELECT bucket, count(amount) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (
    VALUES ('no_store'), ('unknown_product'), ('unlisted_store'), ('unmanaged_store'),
           ('idle_store'), ('reported')
) buckets(bucket) LEFT JOIN sorted USING (bucket)
GROUP BY bucket"""

MISSED_DAILY_LINES_SQL = f"""WITH {_LINE_AMOUNTS_CTE},
judged AS (
    SELECT *, sale_date <> sale_date::DATE AS timed,
           NOT timed AND received_at >= sale_date + INTERVAL 30 HOUR AS late
    FROM valued WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS line_count,
       count(*) FILTER (timed) AS timed_lines, count(*) FILTER (late) AS late_lines,
       coalesce(sum(amount) FILTER (timed OR late), 0)::DOUBLE AS missed_revenue,
       (max(received_at::DATE - sale_date::DATE) FILTER (late))::INT AS max_delay_days
FROM judged GROUP BY 1, 2"""

SNAPSHOT_DRIFT_SQL = f"""WITH {_LINE_AMOUNTS_CTE},
month_ends AS (SELECT last_day(make_date(2024, m, 1)) AS report_date FROM range(1, 13) months(m)),
covered AS (
    SELECT *, received_at < report_date + INTERVAL 30 HOUR AS reported
    FROM valued JOIN month_ends ON sale_date BETWEEN TIMESTAMP '2024-01-01' AND report_date
    WHERE store_id IS NOT NULL
)
SELECT report_date, store_id, count(*) FILTER (NOT reported) AS added_lines,
       coalesce(sum(amount) FILTER (reported), 0)::DOUBLE AS reported_revenue,
       sum(amount)::DOUBLE AS final_revenue,
       count(DISTINCT sales_code) FILTER (reported) AS reported_sales,
       count(DISTINCT sales_code) AS final_sales
FROM covered GROUP BY 1, 2 HAVING added_lines > 0"""

REVENUE_AT_SALE_PRICE_SQL = f"""WITH {_LINE_AMOUNTS_CTE},
edits AS (
    SELECT product_id, effective_at, if(withdrawn, NULL, unit_price)::DECIMAL(38, 2) AS price
    FROM price_edits WHERE effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_at ORDER BY edit_id DESC) = 1
)
SELECT store_id, count(*) AS line_count, sum(amount)::DOUBLE AS current_revenue,
       coalesce(sum(quantity * price), 0)::DOUBLE AS historic_revenue,
       count(*) - count(price) AS unpriced_lines
FROM valued v ASOF LEFT JOIN edits e ON v.product_id = e.product_id AND sale_date >= effective_at
WHERE store_id IS NOT NULL AND {YTD} GROUP BY store_id"""

RECIPIENT_COVERAGE_SQL = f"""
WITH ytd AS (SELECT store_id FROM till_lines WHERE {YTD}),
ids AS (SELECT store_id FROM stores UNION SELECT store_id FROM recipients UNION FROM ytd),
counted AS (
    SELECT store_id, store_id IN (SELECT store_id FROM stores) AS listed,
           (SELECT count(*) FROM recipients r WHERE r.store_id = ids.store_id) AS recipient_rows,
           (SELECT count(DISTINCT nullif({loose("email")}, ''))
            FROM recipients r WHERE r.store_id = ids.store_id) AS addresses,
           (SELECT count(*) FROM ytd WHERE ytd.store_id = ids.store_id) AS ytd_lines
    FROM ids WHERE store_id <> 'BOARD'
)
SELECT *, CASE WHEN NOT listed THEN 'unlisted' WHEN recipient_rows = 0 THEN 'no_recipient'
               WHEN addresses = 0 THEN 'no_address' WHEN ytd_lines = 0 THEN 'no_sales'
               ELSE 'ok' END AS finding
FROM counted"""

DELIVERY_AUDIT_SQL = """
WITH served AS (
    SELECT report_date, [store_id, email] AS addressee, count(*) AS attempts,
           count(*) FILTER (outcome = 'sent') AS sent,
           min(logged_at) AS started_at, max(logged_at) AS ended_at
    FROM (SELECT DISTINCT * FROM mail_log) GROUP BY 1, 2
),
dates_of AS (SELECT list(report_date) AS dates FROM served GROUP BY addressee)
SELECT report_date, sum(attempts)::BIGINT AS attempts, count(*) FILTER (sent > 0) AS delivered,
       count(*) FILTER (sent > 1) AS doubled, count(*) FILTER (sent = 0) AS undelivered,
       (SELECT count(*) FROM dates_of
        WHERE list_min(dates) < report_date AND NOT list_contains(dates, report_date)) AS skipped,
       min(started_at) AS started_at, max(ended_at) AS ended_at
FROM served GROUP BY report_date"""


def _daily_kpis_sql(lines: str, predicate: str) -> str:
    return f"""
    SELECT delivery, unnest(['revenue', 'distinct_products', 'avg_ticket']) AS kpi,
           unnest([revenue, products, revenue / nullif(sales, 0)]) AS value
    FROM (
        SELECT delivery, coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0)::DOUBLE AS revenue,
               count(DISTINCT l.product_id) AS products, count(DISTINCT sales_code) AS sales
        FROM deliveries d
        JOIN {lines} l ON l.store_id = d.store_id AND sale_date = report_date AND {predicate}
        LEFT JOIN products p ON p.product_id = l.product_id
        GROUP BY delivery HAVING count(p.product_id) > 0
    )"""


def _status(value: str) -> str:
    return f"if({value} IS NULL, 'no_data', if({value} >= target, 'green', 'red'))"


RESTATEMENT_NOTICES_SQL = f"""
WITH deliveries AS MATERIALIZED (
    SELECT report_date, store_id, email, max(logged_at) AS sent_at, row_number() OVER () AS delivery
    FROM mail_log WHERE outcome = 'sent' AND store_id <> 'BOARD' GROUP BY 1, 2, 3
),
targets(kpi, target) AS (VALUES ('revenue', 1000), ('distinct_products', 4), ('avg_ticket', 500))
SELECT report_date, store_id, email, kpi, sent_at, target::DOUBLE AS target,
       s.value AS sent_value, {_status("s.value")} AS sent_status,
       f.value AS final_value, {_status("f.value")} AS final_status
FROM (FROM deliveries, targets)
LEFT JOIN ({_daily_kpis_sql("till_lines", "received_at < sent_at")}) s USING (delivery, kpi)
LEFT JOIN ({_daily_kpis_sql(f"({SALE_CORRECTIONS_MERGE_SQL})", "true")}) f USING (delivery, kpi)
WHERE sent_status <> final_status"""


def _snapshot_sql(day: str) -> str:
    deadline = f"TIMESTAMP '{day}' + INTERVAL 30 HOUR"
    lines = over(
        SALE_CORRECTIONS_MERGE_SQL,
        till_lines=f"(FROM till_lines WHERE received_at < {deadline})",
        sale_corrections=f"(FROM sale_corrections WHERE corrected_at < {deadline})",
    )
    edits = f"(FROM price_edits WHERE effective_at < {deadline})"
    return f"""
    SELECT struct_pack(store_id, sales_code, sale_day := strftime(sale_date, '%Y/%m/%d'),
                       product_id, quantity) AS line,
           unit_price::DECIMAL(38, 2) AS price
    FROM ({lines}) JOIN ({over(PRODUCT_LIST_UPSERT_SQL, price_edits=edits)}) USING (product_id)
    SEMI JOIN stores USING (store_id) SEMI JOIN recipients USING (store_id)
    WHERE store_id <> 'BOARD' AND sale_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '{day}'"""


def _unmatched_rows_sql(left: str, right: str) -> str:
    row_num = "row_number() OVER (PARTITION BY line ORDER BY price NULLS LAST)"
    return f"SELECT *, {row_num} AS place, true AS found FROM (FROM {left} EXCEPT ALL FROM {right})"


SNAPSHOT_CHANGES_SQL = f"""
WITH earlier AS ({_snapshot_sql("2024-10-31")}), later AS ({_snapshot_sql("2024-11-29")})
SELECT CASE WHEN o.found AND n.found THEN 'repriced' ELSE if(n.found, 'added', 'removed') END
           AS change,
       unnest(line), o.price::DOUBLE AS old_price, n.price::DOUBLE AS new_price,
       (coalesce(line.quantity, 0) * (coalesce(n.price, 0) - coalesce(o.price, 0)))::DOUBLE
           AS revenue_change
FROM ({_unmatched_rows_sql("earlier", "later")}) o
FULL JOIN ({_unmatched_rows_sql("later", "earlier")}) n USING (line, place)"""
