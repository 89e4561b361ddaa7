-- Up to four same-theme products with enough stock for every short product.
WITH lines AS (
    SELECT DISTINCT ON (feed_file, line_in_file) *
    FROM order_feed WHERE man_code IS NOT NULL AND prod_code IS NOT NULL
),
demand AS (
    SELECT rtrim(man_code) AS man_code, rtrim(prod_code) AS prod_code, count(*) AS quantity,
           string_agg(CAST(idcus AS VARCHAR), ',' ORDER BY ordernumber, line_in_file, feed_file) AS customers
    FROM lines GROUP BY 1, 2
),
short AS (
    SELECT d.*, rtrim(p.pro_theme) AS theme, rtrim(p.pro_name) AS puzz_name
    FROM demand d JOIN products p ON rtrim(p.man_code) = d.man_code AND rtrim(p.pro_code) = d.prod_code
    WHERE p.pro_stock < d.quantity AND p.pro_theme IS NOT NULL
),
pairs AS (
    SELECT s.customers, s.quantity, s.theme, s.puzz_name, s.man_code AS s_man, s.prod_code AS s_prod,
           rtrim(c.man_code) AS man_code, rtrim(c.pro_code) AS pro_code, rtrim(c.pro_name) AS pro_name,
           row_number() OVER (PARTITION BY s.man_code, s.prod_code
                              ORDER BY rtrim(c.pro_code), rtrim(c.man_code)) AS r
    FROM short s JOIN products c ON rtrim(c.pro_theme) = s.theme AND c.pro_stock >= s.quantity
)
SELECT customers, quantity AS quantity_param, theme AS theme_param, puzz_name, man_code, pro_code, pro_name
FROM pairs WHERE r <= 4
