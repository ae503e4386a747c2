-- Share of buyers with two or more orders, by month of the first order.
WITH orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
), buyers AS (
    SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month, count(*) AS n
    FROM orders WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT cohort_month, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM buyers GROUP BY 1
