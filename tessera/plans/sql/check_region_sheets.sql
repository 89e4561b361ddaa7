-- Problems of each region workbook edition.
WITH rows AS (SELECT edition, rtrim(country) AS country, region FROM region_sheets WHERE country IS NOT NULL),
per AS (SELECT edition, country, count(*) AS n, count(*) FILTER (WHERE region IS NULL) AS no_region FROM rows GROUP BY 1, 2),
known AS (SELECT DISTINCT rtrim(country_name) AS country FROM countries),
with_cities AS (SELECT DISTINCT rtrim(co.country_name) AS country FROM cities ci JOIN countries co ON co.cou_id = ci.cou_id),
editions AS (SELECT DISTINCT edition FROM region_sheets)
SELECT edition, country, 'repeated' AS issue FROM per WHERE n > 1
UNION ALL SELECT edition, country, 'no_region' FROM per WHERE no_region > 0
UNION ALL SELECT edition, country, 'unknown' FROM per WHERE country NOT IN (SELECT country FROM known)
UNION ALL
SELECT e.edition, w.country, 'missing' FROM editions e CROSS JOIN with_cities w
WHERE NOT EXISTS (SELECT 1 FROM per p WHERE p.edition = e.edition AND p.country = w.country)
