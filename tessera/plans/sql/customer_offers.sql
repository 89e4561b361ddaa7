-- Up to four best-selling products of each customer's favourite theme that they do not own.
WITH items AS (
    SELECT DISTINCT rtrim(man_code) AS man_code, rtrim(pro_code) AS pro_code, rtrim(pro_name) AS pro_name,
           rtrim(pro_theme) AS theme, pro_stock
    FROM products
),
sold AS (
    SELECT l.invoice_number, i.man_code, i.pro_code, i.theme, l.cant_prod AS units
    FROM invoice_lines l JOIN items i ON i.man_code = rtrim(l.man_code) AND i.pro_code = rtrim(l.pro_code)
    WHERE l.cant_prod > 0
),
bought AS (SELECT v.cus_id, s.* FROM sold s JOIN invoices v USING (invoice_number) JOIN customers c USING (cus_id)),
favourite AS (
    SELECT cus_id, theme FROM bought WHERE theme IS NOT NULL GROUP BY cus_id, theme
    QUALIFY row_number() OVER (PARTITION BY cus_id ORDER BY sum(units) DESC, theme) = 1
),
popular AS (SELECT man_code, pro_code, sum(units) AS units FROM sold GROUP BY ALL)
SELECT f.cus_id, CAST(row_number() OVER (PARTITION BY f.cus_id ORDER BY coalesce(p.units, 0) DESC, i.pro_code, i.man_code) AS INTEGER)
           AS position, f.theme, i.man_code, i.pro_code, i.pro_name
FROM favourite f JOIN items i ON i.theme = f.theme AND i.pro_stock > 0
LEFT JOIN popular p USING (man_code, pro_code)
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.cus_id = f.cus_id AND b.man_code = i.man_code AND b.pro_code = i.pro_code)
QUALIFY position <= 4
