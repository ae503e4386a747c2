-- Declared checks of staged orders: one row per check with its failure count.
WITH orders AS (
    SELECT order_id, user_id, created_at, returned_at, delivered_at, shipped_at, status,
           num_of_item AS num_items_ordered
    FROM shop_orders
), c AS (
    SELECT 'order_id_primary_key' AS "check", 'error' AS severity,
           (SELECT count(*) FROM (SELECT order_id FROM orders GROUP BY order_id
                                  HAVING order_id IS NULL OR count(*) > 1)) AS failures
    UNION ALL SELECT 'user_id_not_null', 'error', count(*) FILTER (WHERE user_id IS NULL) FROM orders
    UNION ALL SELECT 'created_at_not_null', 'error', count(*) FILTER (WHERE created_at IS NULL) FROM orders
    UNION ALL SELECT 'status_not_null', 'warn', count(*) FILTER (WHERE status IS NULL) FROM orders
    UNION ALL SELECT 'num_items_ordered_not_null', 'warn', count(*) FILTER (WHERE num_items_ordered IS NULL) FROM orders
    UNION ALL SELECT 'unexpected_order_status', 'warn',
           count(DISTINCT status) FILTER (WHERE status NOT IN ('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned')) FROM orders
    UNION ALL SELECT 'num_items_ordered_min_0', 'warn', count(*) FILTER (WHERE num_items_ordered < 0) FROM orders
    UNION ALL SELECT 'returned_at_required', 'warn', count(*) FILTER (WHERE status = 'Returned' AND returned_at IS NULL) FROM orders
    UNION ALL SELECT 'returned_after_delivered', 'warn', count(*) FILTER (WHERE returned_at < delivered_at) FROM orders
    UNION ALL SELECT 'delivered_at_required', 'warn',
           count(*) FILTER (WHERE (returned_at IS NOT NULL OR status = 'Complete') AND delivered_at IS NULL) FROM orders
    UNION ALL SELECT 'delivered_after_shipped', 'warn', count(*) FILTER (WHERE delivered_at < shipped_at) FROM orders
    UNION ALL SELECT 'shipped_at_required', 'warn',
           count(*) FILTER (WHERE (delivered_at IS NOT NULL OR status = 'Shipped') AND shipped_at IS NULL) FROM orders
    UNION ALL SELECT 'shipped_after_created', 'warn', count(*) FILTER (WHERE shipped_at < created_at) FROM orders
)
SELECT "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM c
