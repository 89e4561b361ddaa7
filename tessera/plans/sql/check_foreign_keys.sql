-- Orphan rows for every reference between the source tables.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed),
chg AS (SELECT DISTINCT ON (change_id) * FROM product_changes)
SELECT 'order_feed.idcus->customers' AS relation, count(*) AS orphans FROM lines
 WHERE idcus IS NOT NULL AND idcus NOT IN (SELECT cus_id FROM customers)
UNION ALL
SELECT 'order_feed.man_code,prod_code->products', count(*) FROM lines l
 WHERE l.man_code IS NOT NULL AND l.prod_code IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM products p WHERE rtrim(p.man_code) = rtrim(l.man_code) AND rtrim(p.pro_code) = rtrim(l.prod_code))
UNION ALL
SELECT 'customers.city_id->cities', count(*) FROM customers WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities)
UNION ALL
SELECT 'cities.cou_id->countries', count(*) FROM cities WHERE cou_id IS NOT NULL AND cou_id NOT IN (SELECT cou_id FROM countries)
UNION ALL
SELECT 'products.man_code->manufacturers', count(*) FROM products
 WHERE man_code IS NOT NULL AND rtrim(man_code) NOT IN (SELECT rtrim(man_code) FROM manufacturers)
UNION ALL
SELECT 'invoices.cus_id->customers', count(*) FROM invoices WHERE cus_id IS NOT NULL AND cus_id NOT IN (SELECT cus_id FROM customers)
UNION ALL
SELECT 'invoice_lines.invoice_number->invoices', count(*) FROM invoice_lines
 WHERE invoice_number IS NOT NULL AND invoice_number NOT IN (SELECT invoice_number FROM invoices)
UNION ALL
SELECT 'invoice_lines.pro_code,man_code->products', count(*) FROM invoice_lines l
 WHERE l.man_code IS NOT NULL AND l.pro_code IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM products p WHERE rtrim(p.man_code) = rtrim(l.man_code) AND rtrim(p.pro_code) = rtrim(l.pro_code))
UNION ALL
SELECT 'product_changes.pro_code,man_code->products', count(*) FROM chg c
 WHERE c.man_code IS NOT NULL AND c.pro_code IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM products p WHERE rtrim(p.man_code) = rtrim(c.man_code) AND rtrim(p.pro_code) = rtrim(c.pro_code))
