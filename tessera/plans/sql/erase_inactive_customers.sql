-- Customers without an invoice or order in the year before the latest date, and what is erased of them.
WITH activity AS (
    SELECT cus_id, inv_date AS day FROM invoices
    UNION ALL
    SELECT idcus, CAST(try_strptime(ordersdate, '%Y%m%d') AS DATE) FROM order_feed
),
active AS (
    SELECT cus_id FROM activity WHERE day > (SELECT max(day) - 365 FROM activity) AND cus_id IS NOT NULL
)
SELECT cus_id, CASE WHEN i.n > 0 THEN 'anonymised' ELSE 'deleted' END AS action, coalesce(i.n, 0) AS invoices,
       CASE WHEN i.n > 0 THEN 0 ELSE coalesce(o.n, 0) END AS order_lines
FROM customers
LEFT JOIN (SELECT cus_id, count(*) AS n FROM invoices GROUP BY 1) i USING (cus_id)
LEFT JOIN (SELECT idcus AS cus_id, count(DISTINCT (feed_file, line_in_file)) AS n FROM order_feed GROUP BY 1) o USING (cus_id)
WHERE cus_id NOT IN (SELECT cus_id FROM active)
