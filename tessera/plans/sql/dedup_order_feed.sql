-- One row per order element.
SELECT DISTINCT ON (feed_file, line_in_file)
       ordernumber, idcus, man_code, prod_code, ordersdate, feed_file, received_at, line_in_file
FROM order_feed
