-- City dimension with regions from the first workbook edition.
WITH src AS (
    SELECT ci.city_id AS id_js, rtrim(ci.city_name) AS city, rtrim(co.country_name) AS country
    FROM cities ci JOIN countries co ON co.cou_id = ci.cou_id
),
sheet AS (
    SELECT rtrim(country) AS country, arg_min(region, sheet_row) AS region
    FROM region_sheets WHERE edition = 1 AND country IS NOT NULL AND region IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY s.id_js) AS BIGINT) AS id, s.city, s.country,
       coalesce(sh.region, 'N/A') AS region, s.id_js, current_date AS lastupdate
FROM src s LEFT JOIN sheet sh ON sh.country = s.country
UNION ALL
SELECT 0, 'N/A', 'N/A', 'N/A', 0, NULL
