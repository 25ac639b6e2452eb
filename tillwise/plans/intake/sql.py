"""SQL definition of the feed load. File jobs are omitted because SQL cannot read workbooks."""

from tillwise.plans.sql import parse_date_sql

TILL_FEED_LOAD_SQL = f"""
WITH split AS (
    SELECT DISTINCT feed_id,
           [nullif(trim(field, ' '), '') FOR field IN string_split(raw_text, ',')] AS f
    FROM till_feed
),
parsed AS (
    SELECT feed_id, f,
           if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS code,
           {parse_date_sql("f[2]")} AS stamp,
           if(regexp_full_match(f[5], '-?[0-9]+'), try_cast(f[5] AS BIGINT), NULL) AS units,
           CASE WHEN len(f) IS DISTINCT FROM 5 THEN 'bad_shape'
                WHEN f[1] IS NOT NULL AND code IS NULL THEN 'bad_code'
                WHEN f[2] IS NOT NULL AND stamp IS NULL THEN 'bad_date'
                WHEN f[5] IS NOT NULL AND units IS NULL THEN 'bad_quantity'
                ELSE 'accepted' END AS status
    FROM split
)
SELECT feed_id, status, code AS sales_code, stamp AS sale_date, f[3] AS store_id,
       f[4] AS product_id, units AS quantity
FROM parsed WHERE status = 'accepted'
UNION ALL BY NAME
SELECT feed_id, status FROM parsed WHERE status <> 'accepted'"""
