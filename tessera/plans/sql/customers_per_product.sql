-- Order lines per product and the ordering customers joined in order.
WITH lines AS (
    SELECT DISTINCT ON (feed_file, line_in_file) *
    FROM order_feed WHERE man_code IS NOT NULL AND prod_code IS NOT NULL
)
SELECT rtrim(man_code) AS man_code, rtrim(prod_code) AS prod_code, count(*) AS order_lines,
       string_agg(CAST(idcus AS VARCHAR), ',' ORDER BY ordernumber, line_in_file, feed_file) AS customers
FROM lines GROUP BY 1, 2
