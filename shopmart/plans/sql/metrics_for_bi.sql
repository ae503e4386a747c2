WITH lines AS (
  SELECT i.order_id, sum(i.sale_price) AS revenue, sum(i.sale_price - p.cost) AS profit
  FROM order_items i LEFT JOIN products p ON p.id = i.product_id
  GROUP BY i.order_id
), placed AS (
  SELECT o.order_id, date_trunc('week', o.created_at)::DATE AS week, o.status, coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit
  FROM (SELECT DISTINCT order_id, created_at, status FROM shop_orders) o LEFT JOIN lines USING (order_id)
), visits AS (
  SELECT session_id, date_trunc('week', min(created_at))::DATE AS week,
    bool_or(coalesce(event_type = 'purchase', false)) AS purchased
  FROM (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)
  GROUP BY session_id
), facts AS (
  SELECT week, status, 1 AS orders, revenue, profit, 0 AS visits, 0 AS bought FROM placed
  UNION ALL
  SELECT week, NULL, 0, 0, 0, 1, purchased::INT FROM visits
), answers AS (
  SELECT 'total' AS request, NULL::DATE AS week, NULL AS order_status, sum(orders) AS orders, sum(revenue) AS revenue,
    sum(profit) AS profit, sum(visits) AS visits, sum(bought) AS bought FROM facts
  UNION ALL
  SELECT 'week', week, NULL, sum(orders), sum(revenue), sum(profit), sum(visits), sum(bought) FROM facts GROUP BY week
  UNION ALL
  SELECT 'status', NULL, status, count(*), sum(revenue), sum(profit), 0, 0 FROM placed GROUP BY status
  UNION ALL
  SELECT 'week_status', week, status, count(*), sum(revenue), sum(profit), 0, 0 FROM placed GROUP BY week, status
)
SELECT request, week, order_status, orders::BIGINT AS orders, revenue::DOUBLE AS revenue,
  revenue / nullif(orders, 0) AS aov, profit / nullif(revenue, 0) AS margin, bought / nullif(visits, 0) AS conversion
FROM answers
