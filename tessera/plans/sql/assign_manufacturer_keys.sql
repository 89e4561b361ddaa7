-- Maker key of every product; unseen maker codes get the next ids in code order.
WITH dim AS (
    SELECT row_number() OVER (ORDER BY man_code, rtrim(man_desc)) AS id, man_code AS id_js FROM manufacturers
),
fresh AS (
    SELECT DISTINCT rtrim(man_code) AS id_js FROM products
    WHERE rtrim(man_code) NOT IN (SELECT id_js FROM dim)
),
extended AS (
    SELECT id, id_js FROM dim
    UNION ALL
    SELECT (SELECT count(*) FROM dim) + row_number() OVER (ORDER BY id_js), id_js FROM fresh
)
SELECT rtrim(p.pro_code) AS pro_code, rtrim(p.man_code) AS man_code, CAST(e.id AS BIGINT) AS id_manufacturer
FROM products p JOIN extended e ON e.id_js = rtrim(p.man_code)
