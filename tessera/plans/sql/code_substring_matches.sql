-- Ordered codes paired with every catalogue code that contains them.
WITH ordered AS (
    SELECT DISTINCT rtrim(prod_code) AS prod_code FROM order_feed
    WHERE prod_code IS NOT NULL AND length(rtrim(prod_code)) > 0
)
SELECT DISTINCT o.prod_code, rtrim(p.pro_code) AS pro_code, rtrim(p.man_code) AS man_code,
       o.prod_code = rtrim(p.pro_code) AS exact
FROM ordered o JOIN products p ON contains(rtrim(p.pro_code), o.prod_code)
