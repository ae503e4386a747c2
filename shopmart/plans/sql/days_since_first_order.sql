-- Whole days from the buyer's first order to each order.
WITH f AS (SELECT user_id, min(created_at) AS first_at FROM shop_orders GROUP BY user_id)
SELECT o.order_id, CAST(date_sub('day', f.first_at, o.created_at) AS BIGINT) AS days_since_first_order
FROM shop_orders o LEFT JOIN f ON o.user_id = f.user_id
