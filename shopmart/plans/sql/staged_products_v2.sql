-- Staged products, version 2: version 1 plus brand.
SELECT id AS product_id, cost, retail_price, department, brand FROM products
