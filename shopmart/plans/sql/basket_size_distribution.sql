-- Orders by number of lines per month and status.
WITH orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
), per_order AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1)
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.status,
       CAST(coalesce(p.n, 0) AS BIGINT) AS lines, count(*) AS orders
FROM orders o LEFT JOIN per_order p ON o.order_id = p.order_id
GROUP BY 1, 2, 3
