-- Revenue, orders, average order value and margin per day and status.
WITH lines AS (
    SELECT i.order_id, i.sale_price AS price, p.department AS dept, p.cost AS cost,
           p.retail_price AS retail
    FROM order_items i LEFT JOIN products p ON i.product_id = p.id
), measures AS (
    SELECT order_id, sum(price) AS total_sale_price, sum(price - cost) AS total_profit
    FROM lines GROUP BY order_id
), orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
), mart AS (
    SELECT o.order_id, o.user_id, o.created_at AS order_created_at, o.status AS order_status,
           isodow(o.created_at) >= 6 AS order_was_created_on_weekend,
           m.total_sale_price, m.total_profit
    FROM orders o LEFT JOIN measures m ON o.order_id = m.order_id
), g AS (
    SELECT CAST(order_created_at AS DATE) AS order_date, order_status,
           count(DISTINCT order_id) AS orders,
           sum(coalesce(total_sale_price, 0)) AS revenue, sum(coalesce(total_profit, 0)) AS profit
    FROM mart GROUP BY 1, 2
)
SELECT order_date, order_status, orders, revenue, profit, revenue / orders AS aov,
       CASE WHEN revenue <> 0 THEN profit / revenue END AS margin
FROM g
