-- Ordered products whose stock cannot cover demand, with the first order's customer.
WITH lines AS (
    SELECT DISTINCT ON (feed_file, line_in_file) rtrim(man_code) AS man_code, rtrim(prod_code) AS prod_code,
           ordernumber, idcus
    FROM order_feed
    WHERE man_code IS NOT NULL AND prod_code IS NOT NULL AND idcus IS NOT NULL
),
known AS (SELECT * FROM lines WHERE idcus IN (SELECT cus_id FROM customers)),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY man_code, prod_code) AS quantity,
           row_number() OVER (PARTITION BY man_code, prod_code ORDER BY ordernumber, idcus) AS r
    FROM known
)
SELECT r.man_code, r.prod_code, r.quantity, rtrim(c.add_street) AS street, rtrim(c.add_zipcode) AS zipcode,
       c.city_id AS cityid, c.cus_id AS cusid, rtrim(c.cus_lastname) AS lastname, rtrim(c.cus_name) AS name,
       r.ordernumber, rtrim(p.pro_name) AS pro_name, p.pro_stock
FROM ranked r
JOIN products p ON rtrim(p.man_code) = r.man_code AND rtrim(p.pro_code) = r.prod_code
JOIN customers c ON c.cus_id = r.idcus
WHERE r.r = 1 AND p.pro_stock < r.quantity
