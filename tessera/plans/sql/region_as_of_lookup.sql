-- The city-region version valid on each invoice's date.
WITH hist AS ({{load_city_region_history}})
SELECT i.invoice_number,
       CAST(coalesce((SELECT max(h.id) FROM customers c JOIN hist h ON h.id_js = c.city_id
                       WHERE c.cus_id = i.cus_id AND h.id <> 0
                         AND h.start_date <= i.inv_date AND i.inv_date < h.end_date), 0) AS BIGINT) AS id_region
FROM invoices i
