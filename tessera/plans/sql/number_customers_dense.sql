-- Customers numbered 1..n by last name, name and id.
SELECT cus_id, row_number() OVER (ORDER BY rtrim(cus_lastname), rtrim(cus_name), cus_id) AS seq FROM customers
