-- Order lines per manufacturer for products that fall below their minimum stock once all orders are served.
WITH demand AS (
    SELECT rtrim(man_code) AS m, rtrim(prod_code) AS p, count(*) AS quantity
    FROM (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed)
    WHERE man_code IS NOT NULL AND prod_code IS NOT NULL
    GROUP BY 1, 2
),
stock AS (
    SELECT rtrim(man_code) AS man_code, rtrim(pro_code) AS code, trim(pro_name, ' ') AS name, pro_buy_price,
           pro_stock_min, pro_stock_max, pro_stock - coalesce(quantity, 0) AS remaining
    FROM products LEFT JOIN demand ON rtrim(man_code) = m AND rtrim(pro_code) = p
)
SELECT man_code, CAST(row_number() OVER (PARTITION BY man_code ORDER BY code) AS INT) AS line_no,
       trim(code, ' ') || ';'
       || CASE WHEN regexp_matches(name, '[;"\r\n]') THEN '"' || replace(name, '"', '""') || '"' ELSE name END
       || ';' || (pro_stock_max - remaining) || ';'
       || CAST(CAST((pro_stock_max - remaining) * pro_buy_price AS DECIMAL(18, 2)) AS VARCHAR) AS line
FROM stock
WHERE remaining < pro_stock_min AND pro_stock_max - remaining > 0
