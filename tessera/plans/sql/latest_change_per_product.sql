-- Net values a product holds after each change batch.
WITH chg AS (
    SELECT DISTINCT change_id, batch_no, changed_at, rtrim(pro_code) AS pro_code, rtrim(man_code) AS man_code,
           new_theme, new_name
    FROM product_changes
),
themes AS (
    SELECT batch_no, pro_code, man_code, new_theme,
           row_number() OVER (PARTITION BY batch_no, pro_code, man_code ORDER BY changed_at DESC, change_id DESC) AS r
    FROM chg WHERE new_theme IS NOT NULL
),
names AS (
    SELECT batch_no, pro_code, man_code, new_name,
           row_number() OVER (PARTITION BY batch_no, pro_code, man_code ORDER BY changed_at DESC, change_id DESC) AS r
    FROM chg WHERE new_name IS NOT NULL
),
lasts AS (
    SELECT batch_no, pro_code, man_code, change_id AS last_change_id,
           row_number() OVER (PARTITION BY batch_no, pro_code, man_code ORDER BY changed_at DESC, change_id DESC) AS r
    FROM chg
),
counts AS (
    SELECT batch_no, pro_code, man_code, count(DISTINCT change_id) AS changes FROM chg GROUP BY 1, 2, 3
)
SELECT c.batch_no, c.pro_code, c.man_code, t.new_theme, n.new_name, c.changes, l.last_change_id
FROM counts c
LEFT JOIN themes t ON t.r = 1 AND t.batch_no = c.batch_no AND t.pro_code = c.pro_code AND t.man_code = c.man_code
LEFT JOIN names n ON n.r = 1 AND n.batch_no = c.batch_no AND n.pro_code = c.pro_code AND n.man_code = c.man_code
JOIN lasts l ON l.r = 1 AND l.batch_no = c.batch_no AND l.pro_code = c.pro_code AND l.man_code = c.man_code
