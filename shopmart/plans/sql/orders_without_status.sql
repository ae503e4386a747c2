-- Staged orders with no status.
SELECT * FROM (SELECT order_id, user_id, created_at, returned_at, delivered_at, shipped_at, status, num_of_item AS num_items_ordered FROM shop_orders) WHERE status IS NULL
