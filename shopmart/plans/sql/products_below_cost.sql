-- Staged products whose retail price is below their cost.
SELECT id AS product_id, cost, retail_price, department, brand FROM products WHERE retail_price < cost
