-- Units and amount per day, manufacturer, region version, sales junk member and product type.
WITH hist AS ({{load_city_region_history}}),
makers AS ({{load_manufacturer_dim}}),
junk AS ({{load_junk_sales_dim}}),
inv AS (
    SELECT i.invoice_number, strftime(i.inv_date, '%Y%m%d') AS date,
           coalesce((SELECT max(h.id) FROM customers c JOIN hist h ON h.id_js = c.city_id
                      WHERE c.cus_id = i.cus_id AND h.id <> 0
                        AND h.start_date <= i.inv_date AND i.inv_date < h.end_date), 0) AS id_region,
           coalesce(j.id, 0) AS id_junk_sales
    FROM invoices i LEFT JOIN junk j ON j.buy_method = i.buy_code AND j.payment_method = i.pay_code
)
SELECT inv.date, CAST(coalesce(m.id, 0) AS BIGINT) AS id_manufacturer, CAST(inv.id_region AS BIGINT) AS id_region,
       CAST(inv.id_junk_sales AS BIGINT) AS id_junk_sales, coalesce(rtrim(p.pro_type), 'N/A') AS product_type,
       CAST(sum(l.cant_prod) AS BIGINT) AS quantity, CAST(sum(l.price) AS DECIMAL(18,2)) AS amount
FROM invoice_lines l
JOIN inv ON inv.invoice_number = l.invoice_number
LEFT JOIN products p ON rtrim(p.pro_code) = rtrim(l.pro_code) AND rtrim(p.man_code) = rtrim(l.man_code)
LEFT JOIN (SELECT id_js, max(id) AS id FROM makers GROUP BY 1) m ON m.id_js = rtrim(l.man_code)
GROUP BY 1, 2, 3, 4, 5
