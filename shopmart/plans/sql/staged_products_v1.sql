-- Staged products, version 1.
SELECT id AS product_id, cost, retail_price, department FROM products
