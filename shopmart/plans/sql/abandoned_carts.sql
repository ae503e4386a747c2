WITH ev AS (
  SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), carts AS (
  SELECT session_id, sequence_number, created_at FROM ev WHERE event_type = 'cart'
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sequence_number DESC, id DESC) = 1
), owners AS (
  SELECT session_id, min(user_id) AS user_id FROM ev GROUP BY session_id
  HAVING min(user_id) IS NOT NULL AND count(*) FILTER (WHERE event_type = 'purchase') = 0
), viewed AS (
  SELECT ev.session_id, ev.uri
  FROM ev JOIN carts ON carts.session_id = ev.session_id AND ev.sequence_number < carts.sequence_number
  WHERE event_type = 'product'
  QUALIFY row_number() OVER (PARTITION BY ev.session_id ORDER BY ev.sequence_number DESC, id DESC) = 1
)
SELECT session_id, user_id, created_at AS cart_at, uri AS product_link
FROM carts JOIN owners USING (session_id) LEFT JOIN viewed USING (session_id)
