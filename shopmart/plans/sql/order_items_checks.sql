-- Declared checks of staged order lines.
WITH items AS (
    SELECT id AS order_item_id, order_id, user_id, product_id, sale_price AS item_sale_price FROM order_items
), c AS (
    SELECT 'order_item_id_not_null' AS "check", 'error' AS severity,
           count(*) FILTER (WHERE order_item_id IS NULL) AS failures FROM items
    UNION ALL SELECT 'order_item_id_unique', 'error',
           (SELECT count(*) FROM (SELECT order_item_id FROM items WHERE order_item_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'order_id_not_null', 'warn', count(*) FILTER (WHERE order_id IS NULL) FROM items
    UNION ALL SELECT 'user_id_not_null', 'warn', count(*) FILTER (WHERE user_id IS NULL) FROM items
    UNION ALL SELECT 'product_id_not_null', 'warn', count(*) FILTER (WHERE product_id IS NULL) FROM items
    UNION ALL SELECT 'item_sale_price_not_null', 'warn', count(*) FILTER (WHERE item_sale_price IS NULL) FROM items
    UNION ALL SELECT 'order_id_in_orders', 'warn',
           count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM items
    UNION ALL SELECT 'product_id_in_products', 'warn',
           count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)) FROM items
    UNION ALL SELECT 'item_sale_price_min_0', 'warn', count(*) FILTER (WHERE item_sale_price < 0) FROM items
)
SELECT "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM c
