-- City dimension after a first load: ids in city_id order, default region, unknown member.
WITH src AS (
    SELECT ci.city_id AS id_js, rtrim(ci.city_name) AS city, rtrim(co.country_name) AS country
    FROM cities ci JOIN countries co ON co.cou_id = ci.cou_id
)
SELECT CAST(row_number() OVER (ORDER BY id_js) AS BIGINT) AS id, city, country, 'N/A' AS region, id_js,
       current_date AS lastupdate
FROM src
UNION ALL
SELECT 0, 'N/A', 'N/A', 'N/A', 0, NULL
