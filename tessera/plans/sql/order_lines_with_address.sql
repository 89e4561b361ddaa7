-- Every order element through the customer, city and country lookups.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed)
SELECT l.feed_file, l.line_in_file, l.idcus, rtrim(c.cus_lastname) AS lastname, rtrim(c.add_street) AS street,
       rtrim(ci.city_name) AS city_name, rtrim(co.country_name) AS country_name
FROM lines l
LEFT JOIN customers c ON c.cus_id = l.idcus
LEFT JOIN cities ci ON ci.city_id = c.city_id
LEFT JOIN countries co ON co.cou_id = ci.cou_id
