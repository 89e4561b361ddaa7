-- Per product the four products most often on the same invoices.
WITH catalogue AS (SELECT rtrim(man_code) AS man_code, rtrim(pro_code) AS pro_code, rtrim(pro_name) AS name FROM products),
held AS (
    SELECT DISTINCT l.invoice_number, c.* FROM invoice_lines l
    JOIN catalogue c ON c.man_code = rtrim(l.man_code) AND c.pro_code = rtrim(l.pro_code)
    WHERE l.cant_prod > 0
),
pairs AS (
    SELECT a.man_code, a.pro_code, b.man_code AS with_man_code, b.pro_code AS with_pro_code, b.name AS with_name,
           count(*) AS invoices
    FROM held a JOIN held b ON a.invoice_number = b.invoice_number
                           AND (a.man_code <> b.man_code OR a.pro_code <> b.pro_code)
    GROUP BY ALL
),
placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY man_code, pro_code
                                      ORDER BY invoices DESC, with_pro_code, with_man_code) AS INTEGER) AS position
    FROM pairs
)
SELECT man_code, pro_code, position, with_man_code, with_pro_code, with_name, invoices FROM placed WHERE position <= 4
