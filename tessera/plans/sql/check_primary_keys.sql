-- Key, not-null and width violations of the source tables.
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'products' AS table_name, 'duplicate_key' AS rule, 'pro_code,man_code' AS column_name,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT pro_code, man_code FROM products)) AS violations
UNION ALL
SELECT 'products', 'not_null', 'pro_code', count(*) FILTER (WHERE pro_code IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'man_code', count(*) FILTER (WHERE man_code IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'pro_name', count(*) FILTER (WHERE pro_name IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'pro_type', count(*) FILTER (WHERE pro_type IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'pro_buy_price', count(*) FILTER (WHERE pro_buy_price IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'pro_sel_price', count(*) FILTER (WHERE pro_sel_price IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'pro_stock', count(*) FILTER (WHERE pro_stock IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'pro_stock_min', count(*) FILTER (WHERE pro_stock_min IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null', 'pro_stock_max', count(*) FILTER (WHERE pro_stock_max IS NULL) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'pro_code', count(*) FILTER (WHERE length(rtrim(pro_code)) > 12) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'man_code', count(*) FILTER (WHERE length(rtrim(man_code)) > 3) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'pro_name', count(*) FILTER (WHERE length(rtrim(pro_name)) > 35) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'pro_type', count(*) FILTER (WHERE length(rtrim(pro_type)) > 10) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'pro_theme', count(*) FILTER (WHERE length(rtrim(pro_theme)) > 50) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'pro_packaging', count(*) FILTER (WHERE length(rtrim(pro_packaging)) > 20) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'pro_shape', count(*) FILTER (WHERE length(rtrim(pro_shape)) > 20) FROM products
UNION ALL
SELECT 'products', 'too_wide', 'pro_style', count(*) FILTER (WHERE length(rtrim(pro_style)) > 20) FROM products
UNION ALL
SELECT 'customers' AS table_name, 'duplicate_key' AS rule, 'cus_id' AS column_name,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT cus_id FROM customers)) AS violations
UNION ALL
SELECT 'customers', 'not_null', 'cus_id', count(*) FILTER (WHERE cus_id IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'not_null', 'cus_name', count(*) FILTER (WHERE cus_name IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'not_null', 'cus_lastname', count(*) FILTER (WHERE cus_lastname IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'not_null', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'too_wide', 'cus_name', count(*) FILTER (WHERE length(rtrim(cus_name)) > 30) FROM customers
UNION ALL
SELECT 'customers', 'too_wide', 'cus_lastname', count(*) FILTER (WHERE length(rtrim(cus_lastname)) > 30) FROM customers
UNION ALL
SELECT 'customers', 'too_wide', 'add_street', count(*) FILTER (WHERE length(rtrim(add_street)) > 50) FROM customers
UNION ALL
SELECT 'customers', 'too_wide', 'add_zipcode', count(*) FILTER (WHERE length(rtrim(add_zipcode)) > 10) FROM customers
UNION ALL
SELECT 'cities' AS table_name, 'duplicate_key' AS rule, 'city_id' AS column_name,
       (SELECT count(*) FROM cities) - (SELECT count(*) FROM (SELECT DISTINCT city_id FROM cities)) AS violations
UNION ALL
SELECT 'cities', 'not_null', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM cities
UNION ALL
SELECT 'cities', 'not_null', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM cities
UNION ALL
SELECT 'cities', 'not_null', 'cou_id', count(*) FILTER (WHERE cou_id IS NULL) FROM cities
UNION ALL
SELECT 'cities', 'too_wide', 'city_name', count(*) FILTER (WHERE length(rtrim(city_name)) > 30) FROM cities
UNION ALL
SELECT 'countries' AS table_name, 'duplicate_key' AS rule, 'cou_id' AS column_name,
       (SELECT count(*) FROM countries) - (SELECT count(*) FROM (SELECT DISTINCT cou_id FROM countries)) AS violations
UNION ALL
SELECT 'countries', 'not_null', 'cou_id', count(*) FILTER (WHERE cou_id IS NULL) FROM countries
UNION ALL
SELECT 'countries', 'not_null', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM countries
UNION ALL
SELECT 'countries', 'too_wide', 'country_name', count(*) FILTER (WHERE length(rtrim(country_name)) > 30) FROM countries
UNION ALL
SELECT 'manufacturers' AS table_name, 'duplicate_key' AS rule, 'man_code' AS column_name,
       (SELECT count(*) FROM manufacturers) - (SELECT count(*) FROM (SELECT DISTINCT man_code FROM manufacturers)) AS violations
UNION ALL
SELECT 'manufacturers', 'not_null', 'man_code', count(*) FILTER (WHERE man_code IS NULL) FROM manufacturers
UNION ALL
SELECT 'manufacturers', 'not_null', 'man_desc', count(*) FILTER (WHERE man_desc IS NULL) FROM manufacturers
UNION ALL
SELECT 'manufacturers', 'too_wide', 'man_code', count(*) FILTER (WHERE length(rtrim(man_code)) > 3) FROM manufacturers
UNION ALL
SELECT 'manufacturers', 'too_wide', 'man_desc', count(*) FILTER (WHERE length(rtrim(man_desc)) > 25) FROM manufacturers
UNION ALL
SELECT 'invoices' AS table_name, 'duplicate_key' AS rule, 'invoice_number' AS column_name,
       (SELECT count(*) FROM invoices) - (SELECT count(*) FROM (SELECT DISTINCT invoice_number FROM invoices)) AS violations
UNION ALL
SELECT 'invoices', 'not_null', 'invoice_number', count(*) FILTER (WHERE invoice_number IS NULL) FROM invoices
UNION ALL
SELECT 'invoices', 'not_null', 'buy_code', count(*) FILTER (WHERE buy_code IS NULL) FROM invoices
UNION ALL
SELECT 'invoices', 'not_null', 'inv_date', count(*) FILTER (WHERE inv_date IS NULL) FROM invoices
UNION ALL
SELECT 'invoices', 'not_null', 'pay_code', count(*) FILTER (WHERE pay_code IS NULL) FROM invoices
UNION ALL
SELECT 'invoices', 'not_null', 'inv_price', count(*) FILTER (WHERE inv_price IS NULL) FROM invoices
UNION ALL
SELECT 'invoices', 'not_null', 'cus_id', count(*) FILTER (WHERE cus_id IS NULL) FROM invoices
UNION ALL
SELECT 'invoice_lines' AS table_name, 'duplicate_key' AS rule, 'invoice_number,linenr' AS column_name,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM (SELECT DISTINCT invoice_number, linenr FROM invoice_lines)) AS violations
UNION ALL
SELECT 'invoice_lines', 'not_null', 'invoice_number', count(*) FILTER (WHERE invoice_number IS NULL) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'not_null', 'linenr', count(*) FILTER (WHERE linenr IS NULL) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'not_null', 'pro_code', count(*) FILTER (WHERE pro_code IS NULL) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'not_null', 'man_code', count(*) FILTER (WHERE man_code IS NULL) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'not_null', 'cant_prod', count(*) FILTER (WHERE cant_prod IS NULL) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'not_null', 'price_unit', count(*) FILTER (WHERE price_unit IS NULL) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'too_wide', 'pro_code', count(*) FILTER (WHERE length(rtrim(pro_code)) > 12) FROM invoice_lines
UNION ALL
SELECT 'invoice_lines', 'too_wide', 'man_code', count(*) FILTER (WHERE length(rtrim(man_code)) > 3) FROM invoice_lines
) WHERE violations > 0
