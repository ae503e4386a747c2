-- Orders whose declared line count disagrees with their lines, orders without
-- lines, and line groups whose order does not exist.
WITH orders AS (
    SELECT order_id, user_id, created_at, returned_at, delivered_at, shipped_at, status,
           num_of_item AS num_items_ordered
    FROM shop_orders
), counts AS (
    SELECT order_id AS item_order_id, count(*) AS num_of_items_in_order FROM order_items GROUP BY 1
)
SELECT o.*, c.item_order_id, c.num_of_items_in_order
FROM orders o FULL OUTER JOIN counts c ON o.order_id = c.item_order_id
WHERE c.item_order_id IS NULL OR o.order_id IS NULL OR o.num_items_ordered <> c.num_of_items_in_order
