-- Products ranked by stock within their theme, ties sharing a rank, rank <= 4.
WITH ranked AS (
    SELECT rtrim(pro_theme) AS theme, rtrim(pro_code) AS pro_code, rtrim(man_code) AS man_code, pro_stock,
           CAST(rank() OVER (PARTITION BY rtrim(pro_theme) ORDER BY pro_stock DESC) AS INTEGER) AS rank
    FROM products WHERE pro_theme IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 4
