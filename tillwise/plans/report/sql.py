"""Reference SQL for the daily report and its steps, excluding message bodies and markup."""

from tillwise.plans.sql import DAILY, PERIOD_KPIS, PRICED, YTD, over, parse_date_sql

# DuckDB has no Unicode case folding. This covers the Latin and Greek letters used in store names.
_SLUG_EXPR = (
    "replace(replace(replace(lower(store_name), 'ß', 'ss'), 'ς', 'σ'), ' ', '_')"
)
_PLACEHOLDER_PATTERN = r"email\+([^\n]*?)@address\.example"
_REDIRECTED_EMAIL_EXPR = (
    rf"regexp_replace(email, '{_PLACEHOLDER_PATTERN}', 'qa+\1@inbox.example', 'g')"
)
_LINE_COLUMNS = "sales_code, sale_date, store_id, product_id, quantity"

_TARGETS_CTE = """
targets(period, kpi, kpi_order, target) AS (
    VALUES ('daily', 'revenue', 1, 1000), ('ytd', 'revenue', 1, 1650000),
           ('daily', 'distinct_products', 2, 4), ('ytd', 'distinct_products', 2, 120),
           ('daily', 'avg_ticket', 3, 500), ('ytd', 'avg_ticket', 3, 500)
)"""
_KPI_VALUE_EXPR = """CASE kpi WHEN 'revenue' THEN revenue::DOUBLE
                     WHEN 'distinct_products' THEN distinct_products ELSE avg_ticket END"""
_STATUS_EXPR = "CASE WHEN value IS NULL THEN 'no_data' WHEN value >= target THEN 'green' ELSE 'red' END"

_REPORT_CTES = f"""{PERIOD_KPIS}, {_TARGETS_CTE},
managed AS (SELECT DISTINCT store_id FROM recipients WHERE store_id <> 'BOARD'),
board AS (SELECT * FROM recipients WHERE store_id = 'BOARD' ORDER BY source_row LIMIT 1),
managers AS (SELECT * FROM recipients WHERE store_id IS DISTINCT FROM 'BOARD'),
due AS (SELECT * FROM managers UNION ALL SELECT * FROM board),
subjects AS (
    SELECT due.*,
           CASE WHEN store_id = 'BOARD' THEN 'Daily and YTD Store Revenue Rankings - 2024/11/29'
                ELSE 'OnePage 2024/11/29 - ' || coalesce(store_name, 'n/a') END AS subject
    FROM due LEFT JOIN stores USING (store_id)
),
wide AS (
    SELECT store_id,
           d.revenue::DOUBLE AS revenue_daily, d.distinct_products AS distinct_products_daily,
           d.avg_ticket AS avg_ticket_daily,
           y.revenue::DOUBLE AS revenue_ytd, y.distinct_products AS distinct_products_ytd,
           y.avg_ticket AS avg_ticket_ytd
    FROM kpis d JOIN kpis y USING (store_id) WHERE d.period = 'daily' AND y.period = 'ytd'
),
kpi_values AS (
    SELECT store_id, period, kpi, kpi_order, {_KPI_VALUE_EXPR} AS value, target::DOUBLE AS target
    FROM kpis JOIN targets USING (period) WHERE store_id IN (SELECT store_id FROM wide)
),
scorecard AS (
    SELECT *, {_STATUS_EXPR} AS status
    FROM (
        SELECT store_id, store_name, period, kpi, t.kpi_order, value, t.target::DOUBLE AS target
        FROM (SELECT * FROM managed, targets) t
        LEFT JOIN stores USING (store_id) LEFT JOIN kpi_values USING (store_id, period, kpi)
    )
),
ranking AS (
    SELECT period, store_id, store_name, revenue,
           row_number() OVER (PARTITION BY period ORDER BY revenue DESC, store_id) AS position,
           count(*) OVER (PARTITION BY period) AS store_count
    FROM kpis JOIN stores USING (store_id)
),
managed_matches AS (
    SELECT * FROM matches JOIN stores USING (store_id) JOIN managed USING (store_id)
),
paths AS (
    SELECT store_id, {_SLUG_EXPR} AS slug, slug || '/' || slug || '_2024_11_29_sales.xlsx' AS file_path,
           coalesce(slug NOT IN ('', '.', '..') AND strlen(slug) <= 200
                    AND NOT regexp_matches(slug, '[/\\\\\\p{{Cc}}]'), false) AS is_safe
    FROM stores
),
manifest AS (
    SELECT store_id, if(written, 'written', 'rejected') AS status,
           if(written, file_path, NULL) AS file_path,
           if(written, ceil(row_count / 1048575), 0)::INT AS file_count, row_count
    FROM (
        SELECT *, is_safe AND count(*) OVER (PARTITION BY slug) = 1 AS written
        FROM (SELECT store_id, count(*) AS row_count FROM managed_matches WHERE {YTD} GROUP BY 1)
        JOIN paths USING (store_id)
    )
)"""

PERIOD_KPIS_SQL = f"""WITH {PERIOD_KPIS}
SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM kpis"""

STORE_SCORECARD_SQL = f"WITH {_REPORT_CTES} SELECT * FROM scorecard"

WHOLE_DAY_SCORECARD_SQL = f"""WITH {PRICED}, {_TARGETS_CTE},
spans(period, first_day) AS (VALUES ('daily', DATE '2024-11-29'), ('ytd', DATE '2024-01-01')),
kpis AS (
    SELECT period, store_id, sum(amount) AS revenue,
           count(DISTINCT product_id) AS distinct_products,
           sum(amount)::DOUBLE / nullif(count(DISTINCT sales_code), 0) AS avg_ticket
    FROM lines JOIN spans ON sale_day BETWEEN first_day AND DATE '2024-11-29'
    GROUP BY period, store_id HAVING bool_or(matched)
),
managed AS (SELECT DISTINCT store_id FROM recipients WHERE store_id <> 'BOARD')
SELECT store_id, period, kpi, {_KPI_VALUE_EXPR} AS value, target::DOUBLE AS target, {_STATUS_EXPR} AS status
FROM (SELECT * FROM managed, targets) LEFT JOIN kpis USING (store_id, period)"""

RECIPIENT_KPIS_SQL = f"""WITH {_REPORT_CTES}
SELECT * FROM recipients LEFT JOIN stores USING (store_id) LEFT JOIN wide USING (store_id)"""

BOARD_SUMMARY_SQL = f"""WITH {_REPORT_CTES}
SELECT period,
       b.store_id AS best_store_id, b.store_name AS best_store_name,
       b.revenue::DOUBLE AS best_revenue,
       w.store_id AS worst_store_id, w.store_name AS worst_store_name,
       w.revenue::DOUBLE AS worst_revenue,
       b.store_count,
       (SELECT sum(revenue)::DOUBLE FROM ranking r WHERE r.period = b.period) AS total_revenue
FROM ranking b JOIN ranking w USING (period)
WHERE b.position = 1 AND w.position = w.store_count"""

KPI_RANKINGS_SQL = f"""WITH {PERIOD_KPIS}, {_TARGETS_CTE}
SELECT period, kpi, store_id, store_name, {_KPI_VALUE_EXPR} AS value,
       row_number() OVER (
           PARTITION BY period, kpi
           ORDER BY CASE kpi
               WHEN 'revenue' THEN (revenue * 100)::HUGEINT
               WHEN 'distinct_products' THEN distinct_products
               ELSE (revenue * 100)::HUGEINT * 1000000000000000000 // nullif(distinct_sales, 0)
           END DESC NULLS LAST, store_id
       ) AS position
FROM kpis JOIN stores USING (store_id) JOIN targets USING (period)"""

YTD_SALES_DETAIL_SQL = f"""WITH {_REPORT_CTES}
SELECT store_id, sales_code, strftime(sale_date, '%Y/%m/%d') AS sale_day, product_name, store_name,
       quantity, unit_price::DOUBLE AS unit_price
FROM managed_matches WHERE {YTD}"""

SNAPSHOT_ARCHIVE_SQL = f"""WITH {_REPORT_CTES},
snapshots(report_date, received_before) AS (
    VALUES (DATE '2024-11-28', TIMESTAMP '2024-11-29 06:00:00'), (DATE '2024-11-29', NULL)
)
SELECT report_date, store_id, count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM managed_matches JOIN snapshots ON sale_date BETWEEN TIMESTAMP '2024-01-01' AND report_date
WHERE coalesce(received_at < received_before, true)
GROUP BY report_date, store_id"""

STORE_WORKBOOKS_SQL = f"WITH {_REPORT_CTES} SELECT * FROM manifest"

RANKING_WORKBOOKS_SQL = f"""WITH {_REPORT_CTES}
SELECT period, position, store_id, store_name, revenue::DOUBLE AS revenue,
       'board_of_directors/' || period || '_ranking_2024_11_29.xlsx' AS file_path
FROM ranking"""

KPI_TABLE_CELLS_SQL = f"""WITH {_REPORT_CTES},
formats AS (
    SELECT *, if(kpi = 'distinct_products', '{{:.0f}}', '${{:,.2f}}') AS shape FROM scorecard
)
SELECT store_id, period, if(period = 'daily', 'Daily Values', 'YTD Values') AS title,
       'Indicator|' || if(period = 'daily', 'Day', 'Year') || ' Value|Target|Scenario|'
           || string_agg(
               concat_ws('|', ['Revenue', 'Distinct Products', 'Avg Ticket'][kpi_order],
                         coalesce(format(shape, value), 'n/a'), format(shape, target), '◙'),
               '|' ORDER BY kpi_order
           ) AS cell_text,
       string_agg(status, '|' ORDER BY kpi_order) AS colours
FROM formats GROUP BY store_id, period"""

MANAGER_MESSAGE_FIELDS_SQL = f"""WITH {_REPORT_CTES}
SELECT source_row, store_id, email AS recipient, string_split(manager, ' ')[1] AS first_name,
       subject, file_path AS attachment,
       (SELECT count(*) FROM scorecard s WHERE s.store_id = m.store_id AND status = 'green')::INT
           AS green_count
FROM subjects m LEFT JOIN paths USING (store_id) WHERE store_id IS DISTINCT FROM 'BOARD'"""

BOARD_MESSAGE_FIELDS_SQL = f"""WITH {_REPORT_CTES},
shown AS (
    SELECT *, coalesce(store_name, 'n/a') || format(': ${{:,.2f}}', revenue::DOUBLE) AS text
    FROM ranking
)
SELECT email AS recipient, subject,
       (SELECT text FROM shown WHERE period = 'daily' AND position = 1) AS best_daily,
       (SELECT text FROM shown WHERE period = 'daily' AND position = store_count) AS worst_daily,
       (SELECT text FROM shown WHERE period = 'ytd' AND position = 1) AS best_ytd,
       (SELECT text FROM shown WHERE period = 'ytd' AND position = store_count) AS worst_ytd,
       'board_of_directors/daily_ranking_2024_11_29.xlsx;'
           || 'board_of_directors/ytd_ranking_2024_11_29.xlsx' AS attachments
FROM subjects WHERE store_id = 'BOARD'"""

OUTBOX_FIELDS_SQL = f"""WITH {_REPORT_CTES}
SELECT source_row, if(store_id = 'BOARD', 'board', 'manager') AS kind,
       DATE '2024-11-29' AS report_date, 'reports@chain.example' AS sender,
       {_REDIRECTED_EMAIL_EXPR} AS recipient, subject,
       if(kind = 'board', 'board_of_directors/daily_ranking_2024_11_29.xlsx', file_path)
           AS first_attachment,
       if(kind = 'board', 2, coalesce(file_count, 0)) AS attached_count,
       (attached_count = 0)::INT AS missing_count
FROM subjects LEFT JOIN manifest USING (store_id)"""

DAILY_REPORT_RUN_SQL = f"""WITH {_REPORT_CTES}
SELECT output_name, DATE '2024-11-29' AS report_date, row_count
FROM (
    VALUES ('store_scorecard', (SELECT count(*) FROM scorecard)),
           ('ytd_sales_detail', (SELECT count(*) FROM managed_matches WHERE {YTD})),
           ('store_workbooks', (SELECT count(*) FROM manifest)),
           ('ranking_workbooks', (SELECT count(*) FROM ranking)),
           ('message_outbox', (SELECT count(*) FROM due))
) outputs(output_name, row_count)"""

REDIRECT_ADDRESSES_SQL = f"""
SELECT source_row, store_id, {_REDIRECTED_EMAIL_EXPR} AS recipient,
       coalesce(regexp_matches(email, '{_PLACEHOLDER_PATTERN}'), false) AS redirected
FROM recipients"""

OUTBOX_RESUME_SQL = f"""WITH {_REPORT_CTES},
attempts AS (SELECT DISTINCT * FROM mail_log WHERE report_date = DATE '2024-11-29'),
tried AS (
    SELECT source_row, d.store_id, d.email,
           count(*) FILTER (outcome = 'failed') AS failed_attempts,
           min(logged_at) FILTER (outcome = 'sent') AS sent_at
    FROM due d LEFT JOIN attempts a
        ON d.store_id IS NOT DISTINCT FROM a.store_id AND d.email IS NOT DISTINCT FROM a.email
    GROUP BY ALL
)
SELECT source_row, store_id, email,
       CASE WHEN sent_at IS NOT NULL THEN 'done'
            WHEN coalesce(trim(email, ' '), '') = '' THEN 'no_address'
            WHEN min(source_row) OVER (PARTITION BY store_id, email) < source_row THEN 'duplicate'
            ELSE 'pending' END AS state,
       failed_attempts, sent_at
FROM tried"""

DAILY_LINES_SQL = f"SELECT {_LINE_COLUMNS} FROM till_lines WHERE {DAILY}"

YTD_LINES_SQL = f"SELECT {_LINE_COLUMNS} FROM till_lines WHERE {YTD}"

MANAGED_LINES_SQL = f"""
SELECT {_LINE_COLUMNS} FROM till_lines
WHERE store_id IN (SELECT store_id FROM recipients WHERE store_id <> 'BOARD')"""

PRESENTABLE_LINES_SQL = """
SELECT sales_code AS "Sales Code", sale_date AS "Sale Date", store_id AS "Store Id",
       product_id AS "Product Id", quantity AS "Quantity"
FROM till_lines"""

MATCHED_LINES_SQL = f"WITH {PRICED} SELECT {_LINE_COLUMNS}, unit_price::DOUBLE AS unit_price FROM matches"

LINE_REVENUES_SQL = (
    f"WITH {PRICED} SELECT {_LINE_COLUMNS}, amount::DOUBLE AS revenue FROM matches"
)

NAMED_LINES_SQL = f"""WITH {PRICED}
SELECT {_LINE_COLUMNS}, product_name, store_name, unit_price::DOUBLE AS unit_price
FROM matches JOIN stores USING (store_id)"""

STORE_REVENUES_SQL = f"""WITH {PERIOD_KPIS}
SELECT period, store_id, revenue::DOUBLE AS revenue FROM kpis"""

PRODUCT_DIVERSITIES_SQL = f"""WITH {PERIOD_KPIS}
SELECT period, store_id, count(DISTINCT product_id) AS distinct_products
FROM period_lines GROUP BY ALL"""

SALE_COUNTS_SQL = f"""WITH {PERIOD_KPIS}
SELECT period, store_id, count(DISTINCT sales_code) AS distinct_sales
FROM period_lines GROUP BY ALL"""

AVERAGE_TICKETS_SQL = f"""WITH {PERIOD_KPIS}
SELECT period, store_id, revenue::DOUBLE AS revenue, distinct_sales, avg_ticket FROM kpis"""

DAILY_YTD_KPIS_SQL = f"WITH {_REPORT_CTES} SELECT * FROM wide"

SCORED_KPIS_SQL = (
    f"WITH {_REPORT_CTES} SELECT *, {_STATUS_EXPR} AS status FROM kpi_values"
)

TARGET_TALLY_SQL = f"""WITH {_REPORT_CTES}
SELECT period, kpi, {_STATUS_EXPR} AS status, count(*) AS store_count FROM kpi_values GROUP BY ALL"""

SHOWN_FIGURES_SQL = f"""WITH {PERIOD_KPIS}
SELECT period, store_id, format('${{:,.2f}}', revenue::DOUBLE) AS revenue,
       distinct_products::VARCHAR AS distinct_products,
       format('${{:,.2f}}', avg_ticket) AS avg_ticket
FROM kpis"""

_RANKED_STORE_COLUMNS = "period, store_id, store_name, revenue::DOUBLE AS revenue"

LISTED_STORE_REVENUES_SQL = (
    f"WITH {_REPORT_CTES} SELECT {_RANKED_STORE_COLUMNS} FROM ranking"
)

REVENUE_RANKING_SQL = (
    f"WITH {_REPORT_CTES} SELECT {_RANKED_STORE_COLUMNS}, position FROM ranking"
)

BEST_STORES_SQL = f"WITH {_REPORT_CTES} SELECT {_RANKED_STORE_COLUMNS} FROM ranking WHERE position = 1"

WORST_STORES_SQL = f"""WITH {_REPORT_CTES}
SELECT {_RANKED_STORE_COLUMNS} FROM ranking WHERE position = store_count"""

MANAGER_ADDRESSEES_SQL = """
SELECT *, string_split(manager, ' ')[1] AS first_name
FROM recipients WHERE store_id IS DISTINCT FROM 'BOARD'"""

BOARD_ADDRESSEE_SQL = f"WITH {_REPORT_CTES} SELECT * FROM board"

MESSAGE_SUBJECTS_SQL = (
    f"WITH {_REPORT_CTES} SELECT source_row, store_id, subject FROM subjects"
)

WORKBOOK_PATHS_SQL = f"""WITH {_REPORT_CTES}
SELECT *, count(slug) OVER (PARTITION BY slug) > 1 AS collides FROM paths"""

ATTACHMENT_CHECK_SQL = f"""WITH {_REPORT_CTES},
files AS (
    SELECT store_id, file_path, unnest(generate_series(1, file_count)) AS number FROM manifest
)
SELECT source_row, store_id,
       coalesce(string_agg(if(number = 1, file_path, file_path[:-6] || '_' || number || '.xlsx'),
                           ';' ORDER BY number), '') AS attachments,
       (count(file_path) = 0)::INT AS missing_count
FROM managers LEFT JOIN files USING (store_id) GROUP BY source_row, store_id"""

RUN_CALENDAR_SQL = """
SELECT run_date, run_date - 1 AS report_date, year(report_date)::INT AS report_year,
       date_trunc('year', report_date)::TIMESTAMP AS ytd_from,
       report_date::TIMESTAMP AS ytd_through,
       strftime(report_date, '%Y/%m/%d') AS full_label,
       strftime(report_date, '%m/%d') AS short_label,
       strftime(report_date, '%Y_%m_%d') AS file_label,
       new_lines
FROM (
    SELECT received_at::DATE + (hour(received_at) >= 6)::INT AS run_date, count(*) AS new_lines
    FROM till_lines GROUP BY 1
)"""

FEED_DATES_SQL = f"""
SELECT *, {parse_date_sql("date_text")} AS sale_date
FROM (
    SELECT trim(string_split(raw_text, ',')[2], ' ') AS date_text,
           count(DISTINCT feed_id) AS records
    FROM till_feed GROUP BY 1
)"""

STORE_SALES_DETAIL_SQL = (
    f"SELECT * FROM ({YTD_SALES_DETAIL_SQL}) WHERE store_id = 'S000001'"
)

ONE_STORE_REPORT_FIELDS_SQL = f"""WITH {_REPORT_CTES}
SELECT source_row, store_id, recipient, subject, first_attachment, attached_count,
       wide.* EXCLUDE (store_id),
       (SELECT count(*)::INT FROM scorecard
        WHERE store_id = 'S000001' AND status = 'green') AS green_count,
       detail.*
FROM ({OUTBOX_FIELDS_SQL}) JOIN recipients USING (source_row) LEFT JOIN wide USING (store_id),
     (SELECT count(*) AS detail_rows, coalesce(sum(amount), 0)::DOUBLE AS detail_revenue
      FROM managed_matches WHERE {YTD} AND store_id = 'S000001') detail
WHERE store_id = 'S000001'"""

OWN_TARGET_SCORECARD_SQL = f"""WITH {_REPORT_CTES},
entries AS (
    SELECT store_id, period, kpi, target AS own, valid_from FROM store_targets
    WHERE valid_from <= DATE '2024-11-29'
    QUALIFY row_number() OVER (
        PARTITION BY store_id, period, kpi ORDER BY valid_from DESC, target_id DESC) = 1
),
joined AS (
    SELECT *, coalesce(own, target::DECIMAL(18, 2)) AS goal
    FROM scorecard LEFT JOIN entries USING (store_id, period, kpi)
                   LEFT JOIN kpis USING (store_id, period)
)
SELECT store_id, store_name, period, kpi, value, goal::DOUBLE AS target,
       if(own IS NULL, 'chain', 'own') AS origin, if(own IS NULL, NULL, valid_from) AS valid_from,
       CASE WHEN value IS NULL THEN 'no_data'
            WHEN kpi = 'revenue' AND revenue >= goal
              OR kpi = 'distinct_products' AND distinct_products >= goal
              OR kpi = 'avg_ticket' AND revenue >= goal::DECIMAL(38, 2) * distinct_sales
            THEN 'green' ELSE 'red' END AS status
FROM joined"""


def _scorecard_sql(report_date: str, received_before: str) -> str:
    received_lines = (
        f"(FROM till_lines WHERE received_at < TIMESTAMP '{received_before}')"
    )
    scorecard = over(
        STORE_SCORECARD_SQL.replace("2024-11-29", report_date),
        till_lines=received_lines,
    )
    return f"SELECT DATE '{report_date}' AS report_date, * FROM ({scorecard})"


INCREMENTAL_SCORECARD_SQL = f"""
{_scorecard_sql("2024-11-28", "2024-11-29 06:00:00")}
UNION ALL {_scorecard_sql("2024-11-29", "2024-11-30 06:00:00")}
UNION ALL {_scorecard_sql("2024-12-31", "infinity")}"""
