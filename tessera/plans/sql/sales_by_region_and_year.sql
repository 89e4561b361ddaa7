-- Invoices, units and amount per region valid on the invoice date and year.
WITH hist AS ({{load_city_region_history}}),
inv AS (
    SELECT i.invoice_number, i.inv_date,
           coalesce((SELECT max(h.id) FROM customers c JOIN hist h ON h.id_js = c.city_id
                      WHERE c.cus_id = i.cus_id AND h.id <> 0
                        AND h.start_date <= i.inv_date AND i.inv_date < h.end_date), 0) AS id_region
    FROM invoices i
),
totals AS (SELECT invoice_number, sum(cant_prod) AS units, sum(price) AS amount FROM invoice_lines GROUP BY 1)
SELECT coalesce(h.region, 'N/A') AS region, CAST(year(inv.inv_date) AS INTEGER) AS year, count(*) AS invoices,
       CAST(coalesce(sum(t.units), 0) AS BIGINT) AS units, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(18,2)) AS amount
FROM inv LEFT JOIN hist h ON h.id = inv.id_region
LEFT JOIN totals t ON t.invoice_number = inv.invoice_number
GROUP BY 1, 2
