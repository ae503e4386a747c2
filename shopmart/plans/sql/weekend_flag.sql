-- Whether each order was placed on a Saturday or Sunday (UTC).
SELECT order_id, isodow(created_at) >= 6 AS order_was_created_on_weekend FROM shop_orders
