-- Rows of every warehouse table after a load, and the totals of the sales fact.
SELECT 'lk_time' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS units, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM ({{load_time_dim}})
UNION ALL
SELECT 'lk_manufacturers' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS units, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM ({{load_manufacturer_dim}})
UNION ALL
SELECT 'lk_regions' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS units, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM ({{load_region_dim_enriched}})
UNION ALL
SELECT 'lk_regions_2' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS units, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM ({{load_city_region_history}})
UNION ALL
SELECT 'lk_themes' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS units, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM ({{load_theme_dim}})
UNION ALL
SELECT 'lk_junk_sales' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS units, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM ({{load_junk_sales_dim}})
UNION ALL
SELECT 'lk_puzzles' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS units, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM ({{load_product_history}})
UNION ALL
SELECT 'ft_sales', count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(amount) AS DECIMAL(18,2)) FROM ({{load_sales_fact}})
