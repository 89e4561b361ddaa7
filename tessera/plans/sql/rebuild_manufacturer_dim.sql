-- Manufacturer dimension rebuilt from scratch, with the unknown member.
SELECT CAST(row_number() OVER (ORDER BY man_code, rtrim(man_desc)) AS BIGINT) AS id, rtrim(man_desc) AS name,
       man_code AS id_js, current_date AS lastupdate
FROM manufacturers
UNION ALL
SELECT 0, 'N/A', '0', NULL
