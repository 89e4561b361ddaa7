-- Lines, units and amount per puzzle version valid on the invoice date.
WITH hist AS ({{load_product_history}}),
lines AS (
    SELECT l.*, i.inv_date FROM invoice_lines l JOIN invoices i ON i.invoice_number = l.invoice_number
),
versioned AS (
    SELECT l.*,
           coalesce((SELECT max(h.id) FROM hist h
                      WHERE h.id <> 0 AND h.id_js_prod = rtrim(l.pro_code) AND h.id_js_man = rtrim(l.man_code)
                        AND h.start_date <= l.inv_date AND l.inv_date < h.end_date), 0) AS id_puzzle
    FROM lines l
)
SELECT CAST(id_puzzle AS BIGINT) AS id_puzzle, count(*) AS lines, CAST(sum(cant_prod) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(18,2)) AS amount
FROM versioned GROUP BY 1
