-- Order lines and distinct customers per customer country and month.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed)
SELECT coalesce(rtrim(co.country_name), 'N/A') AS country,
       strftime(CAST(try_strptime(l.ordersdate, '%Y%m%d') AS DATE), '%Y-%m') AS month,
       count(*) AS order_lines, count(DISTINCT l.idcus) AS customers
FROM lines l
LEFT JOIN customers c ON c.cus_id = l.idcus
LEFT JOIN cities ci ON ci.city_id = c.city_id
LEFT JOIN countries co ON co.cou_id = ci.cou_id
GROUP BY 1, 2
