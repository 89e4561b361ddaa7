-- Products whose stock is below their number of distinct order lines.
WITH lines AS (
    SELECT DISTINCT ON (feed_file, line_in_file) *
    FROM order_feed
),
demand AS (
    SELECT rtrim(man_code) AS man_code, rtrim(prod_code) AS prod_code, count(*) AS quantity
    FROM lines
    WHERE man_code IS NOT NULL AND prod_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.man_code, d.prod_code, rtrim(p.pro_name) AS pro_name, d.quantity
FROM demand d
JOIN products p ON rtrim(p.man_code) = d.man_code AND rtrim(p.pro_code) = d.prod_code
WHERE p.pro_stock < d.quantity
