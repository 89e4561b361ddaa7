-- Products probably meant by ordered codes that name none, by the first comparison that finds any.
WITH wrong AS (
    SELECT rtrim(man_code) AS man_code, rtrim(prod_code) AS prod_code, count(*) AS lines
    FROM ({{invalid_orders}}) WHERE man_code IS NOT NULL AND prod_code IS NOT NULL GROUP BY 1, 2
),
catalogue AS (SELECT rtrim(man_code) AS man, rtrim(pro_code) AS code, rtrim(pro_name) AS name FROM products),
compared AS (
    SELECT w.man_code, w.prod_code, c.*,
           CASE WHEN lower(c.code) = lower(w.prod_code) AND lower(c.man) = lower(w.man_code) THEN 1
                WHEN lower(c.code) = lower(w.prod_code) THEN 2
                WHEN lower(c.man) = lower(w.man_code) AND levenshtein(lower(c.code), lower(w.prod_code)) = 1 THEN 3
           END AS stage
    FROM wrong w, catalogue c
),
best AS (SELECT man_code, prod_code, min(stage) AS stage FROM compared GROUP BY 1, 2)
SELECT w.man_code, w.prod_code, w.lines,
       CASE b.stage WHEN 1 THEN 'case' WHEN 2 THEN 'maker' WHEN 3 THEN 'typo' ELSE 'none' END AS match,
       c.man AS meant_man_code, c.code AS meant_pro_code, c.name AS meant_name
FROM wrong w
LEFT JOIN best b ON b.man_code = w.man_code AND b.prod_code = w.prod_code
LEFT JOIN compared c ON c.man_code = w.man_code AND c.prod_code = w.prod_code AND c.stage = b.stage
