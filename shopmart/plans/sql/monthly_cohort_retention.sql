-- Buyers of each first-order month active in each later month.
WITH orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
), buyers AS (
    SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month
    FROM orders WHERE user_id IS NOT NULL GROUP BY 1
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM buyers GROUP BY 1),
active AS (
    SELECT DISTINCT o.user_id, b.cohort_month,
           CAST(date_diff('month', b.cohort_month, CAST(date_trunc('month', o.created_at) AS DATE)) AS BIGINT) AS months_after
    FROM orders o JOIN buyers b ON o.user_id = b.user_id
)
SELECT a.cohort_month, a.months_after, count(*) AS active_buyers, any_value(s.cohort_size) AS cohort_size,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
GROUP BY 1, 2
