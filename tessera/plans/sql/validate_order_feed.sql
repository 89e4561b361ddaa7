-- Order elements failing a check, with the first failing check as reason.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed),
checked AS (
    SELECT l.feed_file, l.line_in_file,
        CASE
            WHEN l.man_code IS NULL OR l.prod_code IS NULL OR length(trim(l.man_code)) = 0
                 OR length(trim(l.prod_code)) = 0 THEN 'missing_code'
            WHEN try_strptime(l.ordersdate, '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE rtrim(p.man_code) = rtrim(l.man_code)
                                                        AND rtrim(p.pro_code) = rtrim(l.prod_code)) THEN 'unknown_product'
            WHEN l.idcus IS NULL OR l.idcus NOT IN (SELECT cus_id FROM customers) THEN 'unknown_customer'
        END AS reason
    FROM lines l
)
SELECT * FROM checked WHERE reason IS NOT NULL
