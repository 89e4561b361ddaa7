-- Puzzles with more than one history version.
WITH hist AS ({{load_product_history}})
SELECT id_js_prod AS pro_code, id_js_man AS man_code, count(*) AS versions
FROM hist WHERE id <> 0 GROUP BY 1, 2 HAVING count(*) > 1
