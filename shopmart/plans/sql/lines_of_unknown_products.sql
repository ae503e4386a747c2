-- Staged lines whose product does not exist.
SELECT id AS order_item_id, order_id, user_id, product_id, sale_price AS item_sale_price
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
