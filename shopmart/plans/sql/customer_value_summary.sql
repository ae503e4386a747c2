-- Per buyer: orders, lines, revenue, first and last order and whole days between.
WITH orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
), per_order AS (
    SELECT order_id, count(*) AS n, sum(sale_price) AS revenue FROM order_items GROUP BY 1
)
SELECT o.user_id, count(*) AS orders, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines,
       coalesce(sum(p.revenue), 0.0) AS revenue,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
       CAST(date_sub('day', min(o.created_at), max(o.created_at)) AS BIGINT) AS active_days
FROM orders o LEFT JOIN per_order p ON o.order_id = p.order_id
WHERE o.user_id IS NOT NULL GROUP BY o.user_id
