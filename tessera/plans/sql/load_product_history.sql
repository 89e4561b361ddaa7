-- Type 2 puzzle history after the catalogue load and every change batch.
WITH s0 AS (
    SELECT rtrim(pro_code) AS id_js_prod, rtrim(man_code) AS id_js_man, rtrim(pro_name) AS name0,
           rtrim(pro_theme) AS theme0
    FROM products WHERE rtrim(pro_type) = 'PUZZLE'
),
batches AS (
    SELECT batch_no, min(effective_date) AS d FROM product_changes GROUP BY 1
    UNION ALL SELECT 0, DATE '1900-01-01'
),
chg AS (
    SELECT DISTINCT change_id, batch_no, changed_at, rtrim(pro_code) AS p, rtrim(man_code) AS m, new_theme, new_name
    FROM product_changes
),
grid AS (SELECT s.*, b.batch_no, b.d FROM s0 s CROSS JOIN batches b),
state AS (
    SELECT g.id_js_prod, g.id_js_man, g.batch_no, g.d,
           coalesce((SELECT c.new_name FROM chg c
                      WHERE c.p = g.id_js_prod AND c.m = g.id_js_man AND c.batch_no <= g.batch_no
                        AND c.new_name IS NOT NULL
                      ORDER BY c.batch_no DESC, c.changed_at DESC, c.change_id DESC LIMIT 1), g.name0) AS name,
           coalesce((SELECT c.new_theme FROM chg c
                      WHERE c.p = g.id_js_prod AND c.m = g.id_js_man AND c.batch_no <= g.batch_no
                        AND c.new_theme IS NOT NULL
                      ORDER BY c.batch_no DESC, c.changed_at DESC, c.change_id DESC LIMIT 1), g.theme0) AS theme
    FROM grid g
),
marked AS (
    SELECT *, lag(name) OVER w AS prev_name, lag(theme) OVER w AS prev_theme, row_number() OVER w AS rn
    FROM state WINDOW w AS (PARTITION BY id_js_prod, id_js_man ORDER BY batch_no)
),
points AS (
    SELECT * FROM marked
    WHERE rn = 1 OR name IS DISTINCT FROM prev_name OR theme IS DISTINCT FROM prev_theme
),
versions AS (
    SELECT *, row_number() OVER w AS version, lead(d) OVER w AS next_d
    FROM points WINDOW w AS (PARTITION BY id_js_prod, id_js_man ORDER BY batch_no)
),
per_batch AS (SELECT batch_no, count(*) AS n FROM versions GROUP BY 1),
numbered AS (
    SELECT v.*,
           coalesce((SELECT sum(p.n) FROM per_batch p WHERE p.batch_no < v.batch_no), 0)
           + row_number() OVER (PARTITION BY v.batch_no ORDER BY v.id_js_prod, v.id_js_man) AS id
    FROM versions v
)
SELECT CAST(id AS BIGINT) AS id, name, theme, id_js_prod, id_js_man,
       CASE WHEN batch_no = 0 THEN DATE '1900-01-01' ELSE d END AS start_date,
       coalesce(next_d, DATE '2199-12-31') AS end_date, CAST(version AS INTEGER) AS version,
       CASE WHEN next_d IS NULL THEN 'Y' ELSE 'N' END AS current, current_date AS lastupdate
FROM numbered
UNION ALL
SELECT 0, 'N/A', 'N/A', '0', '0', NULL, NULL, 1, 'Y', current_date
