-- Invoice lines that cannot be loaded, with the first failing check.
WITH checked AS (
    SELECT l.invoice_number, l.linenr,
           CASE
               WHEN l.invoice_number NOT IN (SELECT invoice_number FROM invoices) THEN 'unknown_invoice'
               WHEN NOT EXISTS (SELECT 1 FROM products p WHERE rtrim(p.pro_code) = rtrim(l.pro_code)
                                                           AND rtrim(p.man_code) = rtrim(l.man_code)) THEN 'unknown_product'
               WHEN l.cant_prod <= 0 THEN 'bad_quantity'
           END AS reason
    FROM invoice_lines l
)
SELECT * FROM checked WHERE reason IS NOT NULL
