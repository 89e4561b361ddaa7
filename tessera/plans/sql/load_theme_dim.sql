-- One member per distinct trimmed puzzle theme.
WITH themes AS (
    SELECT DISTINCT rtrim(pro_theme) AS theme FROM products
    WHERE rtrim(pro_type) = 'PUZZLE' AND pro_theme IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY theme) AS BIGINT) AS id, theme FROM themes
