-- Products under their minimum stock and the units to refill to maximum.
SELECT rtrim(pro_code) AS pro_code, rtrim(man_code) AS man_code, rtrim(pro_name) AS pro_name,
       pro_stock, pro_stock_min, pro_stock_max, pro_stock_max - pro_stock AS reorder_units
FROM products WHERE pro_stock < pro_stock_min
