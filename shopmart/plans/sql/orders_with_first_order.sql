-- Staged orders with the time of the buyer's first order.
WITH f AS (SELECT user_id, min(created_at) AS first_order_created_at FROM shop_orders GROUP BY user_id)
SELECT o.user_id, o.order_id, o.created_at, o.returned_at, o.delivered_at, o.shipped_at, o.status,
       o.num_of_item AS num_items_ordered, f.first_order_created_at
FROM shop_orders o LEFT JOIN f ON o.user_id = f.user_id
