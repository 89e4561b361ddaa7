-- Distinct changes that address no catalogue product.
WITH chg AS (SELECT DISTINCT ON (change_id) * FROM product_changes)
SELECT c.change_id, c.batch_no, c.pro_code, c.man_code FROM chg c
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE rtrim(p.pro_code) = rtrim(c.pro_code) AND rtrim(p.man_code) = rtrim(c.man_code))
