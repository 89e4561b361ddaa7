-- Known customers who ordered, with address and order count, numbered by country.
WITH counts AS (
    SELECT idcus, count(DISTINCT ordernumber) AS orders FROM order_feed WHERE idcus IS NOT NULL GROUP BY 1
),
rows AS (
    SELECT c.cus_id, rtrim(c.cus_name) AS name, rtrim(c.cus_lastname) AS lastname, rtrim(c.add_street) AS street,
           rtrim(c.add_zipcode) AS zipcode, rtrim(ci.city_name) AS city_name, rtrim(co.country_name) AS country_name,
           n.orders
    FROM counts n JOIN customers c ON c.cus_id = n.idcus
    LEFT JOIN cities ci ON ci.city_id = c.city_id
    LEFT JOIN countries co ON co.cou_id = ci.cou_id
)
SELECT *, CAST(row_number() OVER (ORDER BY lower(country_name) NULLS LAST, cus_id) AS INTEGER) AS position
FROM rows
