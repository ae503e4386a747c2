-- Offending staged-order rows of each row-level orders check.
WITH orders AS (
    SELECT order_id, user_id, created_at, returned_at, delivered_at, shipped_at, status,
           num_of_item AS num_items_ordered
    FROM shop_orders
), flagged AS (
    SELECT *, [
        CASE WHEN user_id IS NULL THEN 'user_id_not_null' END,
        CASE WHEN created_at IS NULL THEN 'created_at_not_null' END,
        CASE WHEN status IS NULL THEN 'status_not_null' END,
        CASE WHEN num_items_ordered IS NULL THEN 'num_items_ordered_not_null' END,
        CASE WHEN num_items_ordered < 0 THEN 'num_items_ordered_min_0' END,
        CASE WHEN status = 'Returned' AND returned_at IS NULL THEN 'returned_at_required' END,
        CASE WHEN returned_at < delivered_at THEN 'returned_after_delivered' END,
        CASE WHEN (returned_at IS NOT NULL OR status = 'Complete') AND delivered_at IS NULL THEN 'delivered_at_required' END,
        CASE WHEN delivered_at < shipped_at THEN 'delivered_after_shipped' END,
        CASE WHEN (delivered_at IS NOT NULL OR status = 'Shipped') AND shipped_at IS NULL THEN 'shipped_at_required' END,
        CASE WHEN shipped_at < created_at THEN 'shipped_after_created' END
    ] AS names FROM orders
)
SELECT "check", order_id, user_id, created_at, returned_at, delivered_at, shipped_at, status, num_items_ordered
FROM (SELECT *, unnest(names) AS "check" FROM flagged) WHERE "check" IS NOT NULL
