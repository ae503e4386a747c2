-- Declared checks of enriched order lines.
WITH e AS (
    SELECT i.id AS order_item_id, i.order_id, i.user_id, i.product_id, i.sale_price AS item_sale_price,
           p.department AS product_department, p.cost AS product_cost, p.retail_price AS product_retail_price,
           i.sale_price - p.cost AS item_profit, p.retail_price - i.sale_price AS item_discount
    FROM order_items i LEFT JOIN products p ON i.product_id = p.id
), c AS (
    SELECT 'order_item_id_not_null' AS "check", 'error' AS severity,
           count(*) FILTER (WHERE order_item_id IS NULL) AS failures FROM e
    UNION ALL SELECT 'order_item_id_unique', 'error',
           (SELECT count(*) FROM (SELECT order_item_id FROM e WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'order_id_not_null', 'warn', count(*) FILTER (WHERE order_id IS NULL) FROM e
    UNION ALL SELECT 'user_id_not_null', 'warn', count(*) FILTER (WHERE user_id IS NULL) FROM e
    UNION ALL SELECT 'product_id_not_null', 'warn', count(*) FILTER (WHERE product_id IS NULL) FROM e
    UNION ALL SELECT 'item_sale_price_not_null', 'warn', count(*) FILTER (WHERE item_sale_price IS NULL) FROM e
    UNION ALL SELECT 'product_department_not_null', 'warn', count(*) FILTER (WHERE product_department IS NULL) FROM e
    UNION ALL SELECT 'product_cost_not_null', 'warn', count(*) FILTER (WHERE product_cost IS NULL) FROM e
    UNION ALL SELECT 'product_retail_price_not_null', 'warn', count(*) FILTER (WHERE product_retail_price IS NULL) FROM e
    UNION ALL SELECT 'item_profit_not_null', 'warn', count(*) FILTER (WHERE item_profit IS NULL) FROM e
    UNION ALL SELECT 'item_discount_not_null', 'warn', count(*) FILTER (WHERE item_discount IS NULL) FROM e
    UNION ALL SELECT 'item_profit_identity', 'warn',
           count(*) FILTER (WHERE NOT (item_profit = item_sale_price - product_cost)) FROM e
    UNION ALL SELECT 'item_discount_identity', 'warn',
           count(*) FILTER (WHERE NOT (item_discount = product_retail_price - item_sale_price)) FROM e
)
SELECT "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM c
