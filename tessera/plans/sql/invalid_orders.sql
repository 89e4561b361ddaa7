-- Order elements with a missing code or naming no catalogue product.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed)
SELECT l.feed_file, l.line_in_file, l.ordernumber, l.idcus, l.man_code, l.prod_code
FROM lines l
WHERE NOT EXISTS (
    SELECT 1 FROM products p
    WHERE rtrim(p.man_code) = rtrim(l.man_code) AND rtrim(p.pro_code) = rtrim(l.prod_code))
