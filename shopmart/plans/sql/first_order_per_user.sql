-- Earliest order time per buyer, every status counted; NULL buyer is one group.
SELECT user_id, min(created_at) AS first_order_created_at
FROM shop_orders GROUP BY user_id
