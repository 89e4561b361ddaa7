-- Type 2 history of each city's region over the workbook editions.
WITH src AS (
    SELECT ci.city_id AS id_js, rtrim(ci.city_name) AS city, rtrim(co.country_name) AS country
    FROM cities ci JOIN countries co ON co.cou_id = ci.cou_id
),
eds AS (
    SELECT edition,
           CASE WHEN min(effective_arg) IS NULL OR length(min(effective_arg)) = 0 THEN current_date
                ELSE CAST(strptime(min(effective_arg), '%d/%m/%Y') AS DATE) END AS d
    FROM region_sheets GROUP BY 1
),
sheet AS (
    SELECT edition, rtrim(country) AS country, arg_min(region, sheet_row) AS region
    FROM region_sheets WHERE country IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
),
state AS (
    SELECT s.id_js, s.city, s.country, e.edition, e.d, coalesce(sh.region, 'N/A') AS region
    FROM src s CROSS JOIN eds e LEFT JOIN sheet sh ON sh.edition = e.edition AND sh.country = s.country
),
marked AS (
    SELECT *, lag(region) OVER w AS prev_region, row_number() OVER w AS rn
    FROM state WINDOW w AS (PARTITION BY id_js ORDER BY edition)
),
points AS (SELECT * FROM marked WHERE rn = 1 OR region IS DISTINCT FROM prev_region),
versions AS (
    SELECT *, row_number() OVER w AS version, lead(d) OVER w AS next_d
    FROM points WINDOW w AS (PARTITION BY id_js ORDER BY edition)
),
per_edition AS (SELECT edition, count(*) AS n FROM versions GROUP BY 1),
numbered AS (
    SELECT v.*,
           coalesce((SELECT sum(p.n) FROM per_edition p WHERE p.edition < v.edition), 0)
           + row_number() OVER (PARTITION BY v.edition ORDER BY v.id_js) AS id,
           min(v.edition) OVER () AS first_edition
    FROM versions v
)
SELECT CAST(id AS BIGINT) AS id, city, country, region, id_js,
       CASE WHEN edition = first_edition THEN DATE '1900-01-01' ELSE d END AS start_date,
       coalesce(next_d, DATE '2199-12-31') AS end_date, CAST(version AS INTEGER) AS version,
       CASE WHEN next_d IS NULL THEN 'Y' ELSE 'N' END AS current, current_date AS lastupdate
FROM numbered
UNION ALL
SELECT 0, 'N/A', 'N/A', 'N/A', 0, NULL, NULL, 1, 'Y', current_date
