-- Orders shipped or delivered by their status or times, but with no ship time.
SELECT * FROM (SELECT order_id, user_id, created_at, returned_at, delivered_at, shipped_at, status, num_of_item AS num_items_ordered FROM shop_orders) WHERE (delivered_at IS NOT NULL OR status = 'Shipped') AND shipped_at IS NULL
