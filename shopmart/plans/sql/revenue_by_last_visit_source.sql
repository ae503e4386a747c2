-- Every order meets all earlier visits of its buyer; the latest one gets the credit.
WITH ev AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), visits AS (
  SELECT session_id, min(user_id) AS user_id, min(created_at) AS started_at,
    arg_min(traffic_source, (sequence_number, id)) AS traffic_source
  FROM ev GROUP BY session_id
), placed AS (
  SELECT DISTINCT order_id, user_id, created_at FROM shop_orders
), credited AS (
  SELECT p.order_id, v.traffic_source
  FROM placed p LEFT JOIN visits v ON v.user_id = p.user_id AND v.started_at <= p.created_at
  QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY v.started_at DESC NULLS LAST, v.session_id) = 1
), revenue AS (
  SELECT order_id, sum(sale_price) AS revenue FROM order_items GROUP BY order_id
)
SELECT traffic_source, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM credited LEFT JOIN revenue USING (order_id)
GROUP BY traffic_source
