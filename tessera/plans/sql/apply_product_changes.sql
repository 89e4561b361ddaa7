-- The products table after every change batch in order.
WITH chg AS (
    SELECT DISTINCT change_id, batch_no, changed_at, rtrim(pro_code) AS p, rtrim(man_code) AS m, new_theme, new_name
    FROM product_changes
)
SELECT pr.pro_code, pr.man_code,
       coalesce((SELECT c.new_name FROM chg c WHERE c.p = rtrim(pr.pro_code) AND c.m = rtrim(pr.man_code)
                   AND c.new_name IS NOT NULL ORDER BY c.batch_no DESC, c.changed_at DESC, c.change_id DESC LIMIT 1),
                pr.pro_name) AS pro_name,
       pr.pro_description, pr.pro_type,
       coalesce((SELECT c.new_theme FROM chg c WHERE c.p = rtrim(pr.pro_code) AND c.m = rtrim(pr.man_code)
                   AND c.new_theme IS NOT NULL ORDER BY c.batch_no DESC, c.changed_at DESC, c.change_id DESC LIMIT 1),
                pr.pro_theme) AS pro_theme,
       pr.pro_pieces, pr.pro_packaging, pr.pro_shape, pr.pro_style, pr.pro_buy_price, pr.pro_sel_price,
       pr.pro_stock, pr.pro_stock_min, pr.pro_stock_max
FROM products pr
