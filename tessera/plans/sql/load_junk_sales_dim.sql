-- Purchase channel and payment method pairs seen on invoices.
WITH pairs AS (SELECT DISTINCT buy_code, pay_code FROM invoices)
SELECT CAST(row_number() OVER (ORDER BY buy_code, pay_code) AS BIGINT) AS id, buy_code AS buy_method,
       pay_code AS payment_method
FROM pairs
