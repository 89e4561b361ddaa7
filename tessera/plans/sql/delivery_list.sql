-- Coverable products with the address of their first order, numbered by country.
WITH lines AS (
    SELECT DISTINCT ON (feed_file, line_in_file) rtrim(man_code) AS man_code, rtrim(prod_code) AS prod_code,
           ordernumber, idcus
    FROM order_feed
    WHERE man_code IS NOT NULL AND prod_code IS NOT NULL AND idcus IS NOT NULL
),
known AS (SELECT * FROM lines WHERE idcus IN (SELECT cus_id FROM customers)),
grouped AS (
    SELECT man_code, prod_code, count(*) AS quantity,
           min(ordernumber) AS ordernumber
    FROM known GROUP BY 1, 2
),
firsts AS (
    SELECT g.man_code, g.prod_code, g.quantity, g.ordernumber,
           (SELECT min(k.idcus) FROM known k
             WHERE k.man_code = g.man_code AND k.prod_code = g.prod_code AND k.ordernumber = g.ordernumber) AS idcus
    FROM grouped g
),
kept AS (
    SELECT f.* FROM firsts f
    JOIN products p ON rtrim(p.man_code) = f.man_code AND rtrim(p.pro_code) = f.prod_code
    WHERE p.pro_stock >= f.quantity
),
rows AS (
    SELECT rtrim(c.cus_name) AS name, rtrim(c.cus_lastname) AS lastname, rtrim(c.add_zipcode) AS zipcode,
           rtrim(c.add_street) AS street, rtrim(ci.city_name) AS city_name, rtrim(co.country_name) AS country_name,
           k.ordernumber, k.man_code, k.prod_code
    FROM kept k
    JOIN customers c ON c.cus_id = k.idcus
    LEFT JOIN cities ci ON ci.city_id = c.city_id
    LEFT JOIN countries co ON co.cou_id = ci.cou_id
)
SELECT name, lastname, zipcode, street, city_name, country_name, ordernumber,
       CAST(row_number() OVER (ORDER BY lower(country_name) NULLS LAST, ordernumber, man_code, prod_code) AS INTEGER)
           AS position
FROM rows
