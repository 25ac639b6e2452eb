"""SQL definitions of the merchandise jobs. For the graph jobs, only the edges are defined here."""

from tillwise.plans.sql import PRICED, YTD

_BASKET_CTES = """
items AS (
    SELECT DISTINCT store_id, sales_code, product_id FROM till_lines
    WHERE quantity > 0
        AND store_id IS NOT NULL AND sales_code IS NOT NULL AND product_id IS NOT NULL
),
counts AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id),
meetings AS (
    SELECT store_id, sales_code, a.product_id AS product_a, b.product_id AS product_b
    FROM items a JOIN items b USING (store_id, sales_code) WHERE a.product_id < b.product_id
),
pairs AS (
    SELECT product_a, product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM meetings
    JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
    GROUP BY ALL HAVING together >= 5
)"""

_ASSORTMENT_CTES = f"""
sold AS (
    SELECT DISTINCT store_id, product_id FROM till_lines JOIN stores USING (store_id)
    WHERE {YTD} AND product_id IS NOT NULL
),
sizes AS (
    SELECT store_id, count(product_id) AS size
    FROM stores LEFT JOIN sold USING (store_id) GROUP BY store_id
)"""

TOP_PRODUCTS_PER_STORE_SQL = f"""WITH {PRICED},
earned AS (
    SELECT store_id, product_id, coalesce(sum(amount), 0) AS amount
    FROM matches WHERE {YTD} GROUP BY ALL
),
moved AS (
    SELECT store_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM till_lines WHERE {YTD} GROUP BY ALL
)
SELECT store_id, (row_number() OVER (store ORDER BY amount DESC, product_id))::INT AS position,
       product_id, amount::DOUBLE AS revenue, units,
       if(sum(amount) OVER store > 0, amount::DOUBLE / (sum(amount) OVER store)::DOUBLE, NULL)
           AS share
FROM earned JOIN moved USING (store_id, product_id)
WINDOW store AS (PARTITION BY store_id) QUALIFY position <= 5"""

PRODUCT_ABC_CLASSES_SQL = f"""WITH {PRICED},
earned AS (
    SELECT product_id, sum(amount) AS earned FROM matches WHERE {YTD} GROUP BY 1 HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(earned) OVER best_first AS so_far,
           sum(earned) OVER () AS whole
    FROM earned WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, position,
       so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - earned) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - earned) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

PRODUCT_RETURN_RATES_SQL = f"""WITH {PRICED}
SELECT product_id, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate,
       count(DISTINCT store_id) FILTER (quantity < 0) AS returning_stores,
       (SELECT coalesce(-sum(amount), 0)::DOUBLE FROM matches m
        WHERE m.product_id = l.product_id AND m.quantity < 0) AS returned_value
FROM till_lines l WHERE product_id IS NOT NULL GROUP BY product_id"""

PRICE_ELASTICITY_SQL = """
WITH weekly AS (
    SELECT product_id, sale_date::DATE - dayofweek(sale_date)::INT AS week, sum(quantity) AS units
    FROM till_lines WHERE quantity > 0 AND product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY 1, 2
),
shares AS (
    SELECT product_id, week::TIMESTAMP AS start,
           units / sum(units) OVER (PARTITION BY week) AS share
    FROM weekly
),
edits AS (
    SELECT * FROM price_edits WHERE effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_at ORDER BY edit_id DESC) = 1
),
priced AS MATERIALIZED (
    SELECT s.*, unit_price, withdrawn
    FROM shares s ASOF JOIN edits e ON s.product_id = e.product_id AND start >= effective_at
)
SELECT product_id, count(*) AS week_count, count(DISTINCT unit_price) AS price_count,
       regr_slope(ln(share), ln(unit_price)) AS elasticity
FROM priced WHERE withdrawn IS NOT TRUE AND unit_price > 0
GROUP BY product_id HAVING week_count >= 8 AND price_count >= 2"""

ASSORTMENT_GAPS_SQL = f"""WITH {_ASSORTMENT_CTES},
candidates AS (
    SELECT product_id, count(*) AS store_reach
    FROM sold SEMI JOIN products USING (product_id) GROUP BY product_id
)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY store_reach DESC, product_id))::INT
           AS position,
       product_id, store_reach, (120 - size)::INT AS shortfall
FROM (SELECT * FROM sizes, candidates WHERE size < 120) ANTI JOIN sold USING (store_id, product_id)
QUALIFY position <= shortfall"""

SIMILAR_STORES_SQL = f"""WITH {_ASSORTMENT_CTES},
sized AS (SELECT * FROM sold JOIN sizes USING (store_id))
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (product_id) WHERE a.store_id < b.store_id
GROUP BY store_a, store_b, a.size, b.size HAVING similarity >= 0.5"""

BASKET_PAIRS_SQL = f"""WITH {_BASKET_CTES}
SELECT *, together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT (store_id, sales_code)) FROM items)
           / (baskets_a * baskets_b) AS lift
FROM pairs"""

FREQUENT_OUTFITS_SQL = f"""WITH {_BASKET_CTES},
twos AS (
    SELECT store_id, sales_code, [product_a, product_b] AS ids FROM meetings
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b) >= 10
),
threes AS (
    SELECT store_id, sales_code, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN items USING (store_id, sales_code) WHERE product_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= 10
),
fours AS (
    SELECT list_append(threes.ids, product_id) AS ids
    FROM threes JOIN items USING (store_id, sales_code) WHERE product_id > threes.ids[3]
)
SELECT array_to_string(ids, '|') AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count
FROM (SELECT ids FROM threes UNION ALL SELECT ids FROM fours)
GROUP BY ids HAVING basket_count >= 10"""

FAMILY_LINKS_SQL = f"""WITH {_BASKET_CTES}
SELECT product_a, product_b FROM pairs WHERE 50 * together >= greatest(baskets_a, baskets_b)"""

BASKET_COUNTS_SQL = f"WITH {_BASKET_CTES} SELECT * FROM counts"
