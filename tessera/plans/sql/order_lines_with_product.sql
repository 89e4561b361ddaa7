-- Every order element with its product's name, theme and stock.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed)
SELECT l.feed_file, l.line_in_file, l.ordernumber, rtrim(l.man_code) AS man_code, rtrim(l.prod_code) AS prod_code,
       p.pro_code IS NOT NULL AS matched, rtrim(p.pro_name) AS pro_name, rtrim(p.pro_theme) AS pro_theme, p.pro_stock
FROM lines l
LEFT JOIN products p ON rtrim(p.man_code) = rtrim(l.man_code) AND rtrim(p.pro_code) = rtrim(l.prod_code)
