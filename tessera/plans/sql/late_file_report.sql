-- Order files that arrived at least one day after their order date.
WITH files AS (
    SELECT feed_file, min(ordersdate) AS ordersdate, min(received_at) AS first_received,
           count(DISTINCT line_in_file) AS lines
    FROM order_feed GROUP BY feed_file
)
SELECT feed_file, CAST(try_strptime(ordersdate, '%Y%m%d') AS DATE) AS order_date, first_received,
       CAST(datediff('day', CAST(try_strptime(ordersdate, '%Y%m%d') AS DATE), CAST(first_received AS DATE)) AS INTEGER)
           AS days_late,
       lines
FROM files
WHERE datediff('day', CAST(try_strptime(ordersdate, '%Y%m%d') AS DATE), CAST(first_received AS DATE)) >= 1
