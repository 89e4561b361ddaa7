-- Short products and missing units per maker.
WITH lines AS (
    SELECT DISTINCT ON (feed_file, line_in_file) *
    FROM order_feed WHERE man_code IS NOT NULL AND prod_code IS NOT NULL
),
demand AS (
    SELECT rtrim(man_code) AS man_code, rtrim(prod_code) AS prod_code, count(*) AS quantity FROM lines GROUP BY 1, 2
),
short AS (
    SELECT d.man_code, d.quantity, p.pro_stock
    FROM demand d JOIN products p ON rtrim(p.man_code) = d.man_code AND rtrim(p.pro_code) = d.prod_code
    WHERE p.pro_stock < d.quantity
)
SELECT s.man_code, coalesce(rtrim(m.man_desc), 'N/A') AS maker, count(*) AS short_products,
       CAST(sum(s.quantity - s.pro_stock) AS BIGINT) AS missing_units
FROM short s LEFT JOIN manufacturers m ON rtrim(m.man_code) = s.man_code
GROUP BY s.man_code, m.man_desc
