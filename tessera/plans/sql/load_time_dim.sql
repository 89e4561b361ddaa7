-- Calendar days from the first to the last invoice date.
WITH days AS (
    SELECT CAST(unnest(generate_series(min(inv_date), max(inv_date), INTERVAL 1 DAY)) AS DATE) AS d FROM invoices
)
SELECT strftime(d, '%Y%m%d') AS dateid, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS week_day,
       strftime(d, '%A') AS week_desc, strftime(d, '%a') AS week_short_desc,
       strftime(d, '%B') AS month_desc, strftime(d, '%b') AS month_short_desc
FROM days
