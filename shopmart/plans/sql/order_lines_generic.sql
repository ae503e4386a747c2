-- Order lines staged by the generic rule: id renamed after the table, first.
SELECT id AS order_item_id, order_id, user_id, product_id, status, created_at, sale_price
FROM order_items
