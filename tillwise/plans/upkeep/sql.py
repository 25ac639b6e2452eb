"""SQL definitions of the tables written by the upkeep jobs."""

from tillwise.plans.intake.sql import TILL_FEED_LOAD_SQL
from tillwise.plans.sql import PRICED, over

_LINE_COLUMNS_SQL = "sales_code, sale_date, store_id, product_id, quantity"

SALES_HISTORY_LOAD_SQL = """
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS sale_month,
       CASE WHEN received_at < TIMESTAMP '2024-11-29 06:00:00' THEN 1
            WHEN received_at < TIMESTAMP '2024-11-30 06:00:00' THEN 2 ELSE 3 END AS load_no,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT store_id) AS store_count
FROM till_lines GROUP BY 1, 2"""

SALE_CORRECTIONS_MERGE_SQL = """
WITH winners AS (
    SELECT * FROM sale_corrections
    WHERE store_id IS NOT NULL AND sales_code IS NOT NULL AND new_lines IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, sales_code ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT sales_code, sale_date, store_id, product_id, quantity, NULL::BIGINT AS correction_id
FROM till_lines ANTI JOIN winners USING (store_id, sales_code)
UNION ALL
SELECT sales_code, sale_date, store_id, line.product_id, line.quantity, correction_id
FROM (SELECT *, unnest(new_lines) AS line FROM winners)"""

PRICED_LINES_SQL = f"""WITH {PRICED}
SELECT sales_code, sale_date, store_id, store_name, product_id, product_name, quantity,
       unit_price::DOUBLE AS unit_price, amount::DOUBLE AS revenue
FROM matches LEFT JOIN stores USING (store_id)"""

PRODUCT_LIST_UPSERT_SQL = """
WITH winners AS (
    SELECT * FROM price_edits WHERE product_id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_at DESC, edit_id DESC) = 1
)
SELECT product_id, product_name, unit_price::DOUBLE AS unit_price, 'kept' AS origin
FROM products ANTI JOIN winners USING (product_id)
UNION ALL
SELECT product_id, product_name, unit_price::DOUBLE,
       if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted')
FROM winners WHERE withdrawn IS NOT TRUE"""

PRICE_HISTORY_SQL = """
WITH states AS (
    SELECT product_id, effective_at, withdrawn IS NOT TRUE AS listed,
           if(listed, unit_price, NULL) AS price
    FROM price_edits WHERE product_id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_at ORDER BY edit_id DESC) = 1
),
marked AS (
    SELECT *, lead(effective_at) OVER timeline AS next_at,
           lag(listed) OVER timeline IS DISTINCT FROM listed
               OR lag(price) OVER timeline IS DISTINCT FROM price AS starts_run
    FROM states WINDOW timeline AS (PARTITION BY product_id ORDER BY effective_at)
),
numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY product_id ORDER BY effective_at) AS run
    FROM marked
)
SELECT product_id, min(effective_at) AS valid_from,
       if(count(next_at) = count(*), max(next_at), NULL) AS valid_to,
       price::DOUBLE AS unit_price, count(*) AS edit_count
FROM numbered WHERE listed GROUP BY product_id, run, price"""

YEAR_END_CLOSE_SQL = f"""
WITH fed AS (
    SELECT {_LINE_COLUMNS_SQL} FROM till_lines
    UNION ALL SELECT {_LINE_COLUMNS_SQL} FROM ({TILL_FEED_LOAD_SQL}) WHERE status = 'accepted'
),
single AS (
    SELECT DISTINCT * FROM fed WHERE sales_code IS NOT NULL
    UNION ALL SELECT * FROM fed WHERE sales_code IS NULL
),
stages AS (
    SELECT 1 AS stage, {_LINE_COLUMNS_SQL} FROM till_lines
    UNION ALL SELECT 2, * FROM fed
    UNION ALL SELECT 3, * FROM single
    UNION ALL SELECT 4, {_LINE_COLUMNS_SQL} FROM ({over(SALE_CORRECTIONS_MERGE_SQL, till_lines="single")})
),
sums AS (
    SELECT store_id,
           sum(if(stage = 1, amount, 0)) AS r1, sum(if(stage = 2, amount, 0)) AS r2,
           sum(if(stage = 3, amount, 0)) AS r3, sum(if(stage = 4, amount, 0)) AS r4,
           count(DISTINCT product_id) FILTER (stage = 4) AS distinct_products,
           count(DISTINCT sales_code) FILTER (stage = 4) AS sales
    FROM (SELECT *, coalesce(quantity * unit_price::DECIMAL(38, 2), 0) AS amount
          FROM stages LEFT JOIN products USING (product_id))
    WHERE year(sale_date) = 2024 AND store_id IS NOT NULL GROUP BY store_id
)
SELECT store_id, r1::DOUBLE AS opening_revenue, (r2 - r1)::DOUBLE AS feed_change,
       (r3 - r2)::DOUBLE AS copies_change, (r4 - r3)::DOUBLE AS corrections_change,
       r4::DOUBLE AS closing_revenue, distinct_products, r4::DOUBLE / nullif(sales, 0) AS avg_ticket
FROM sums"""
