-- Sales by region, theme and year with all subtotals; null stands for all.
WITH regions AS ({{load_city_region_history}}),
puzzles AS ({{load_product_history}}),
lines AS (
    SELECT l.invoice_number, l.cant_prod, l.price, CAST(year(i.inv_date) AS INTEGER) AS year,
           coalesce(r.region, 'N/A') AS region, coalesce(p.theme, 'N/A') AS theme
    FROM invoice_lines l
    JOIN invoices i ON i.invoice_number = l.invoice_number
    LEFT JOIN customers c ON c.cus_id = i.cus_id
    LEFT JOIN regions r ON r.id <> 0 AND r.id_js = c.city_id AND r.start_date <= i.inv_date AND i.inv_date < r.end_date
    LEFT JOIN puzzles p ON p.id <> 0 AND p.id_js_prod = rtrim(l.pro_code) AND p.id_js_man = rtrim(l.man_code)
                       AND p.start_date <= i.inv_date AND i.inv_date < p.end_date
)
SELECT region, theme, year, count(DISTINCT invoice_number) AS invoices, CAST(sum(cant_prod) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(18,2)) AS amount
FROM lines GROUP BY CUBE (region, theme, year)
