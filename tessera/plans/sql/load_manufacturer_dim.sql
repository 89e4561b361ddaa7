-- Manufacturer dimension after a first load: ids in code order, no unknown member.
SELECT CAST(row_number() OVER (ORDER BY man_code, rtrim(man_desc)) AS BIGINT) AS id, rtrim(man_desc) AS name,
       man_code AS id_js, current_date AS lastupdate
FROM manufacturers
