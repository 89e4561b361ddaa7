-- Invoices whose stated total differs from the sum of their lines.
WITH totals AS (SELECT invoice_number, sum(price) AS lines_total, count(*) AS lines FROM invoice_lines GROUP BY 1)
SELECT i.invoice_number, i.inv_price, CAST(coalesce(t.lines_total, 0) AS DECIMAL(18,2)) AS lines_total,
       coalesce(t.lines, 0) AS lines
FROM invoices i LEFT JOIN totals t ON t.invoice_number = i.invoice_number
WHERE i.inv_price <> coalesce(t.lines_total, 0)
