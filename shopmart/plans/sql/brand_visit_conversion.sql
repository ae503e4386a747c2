WITH ev AS (
  SELECT session_id, event_type,
    nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
  FROM web_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), bought AS (
  SELECT DISTINCT session_id FROM ev WHERE event_type = 'purchase'
)
SELECT brand_name, count(DISTINCT ev.session_id) AS visits,
  count(DISTINCT bought.session_id) AS purchasing_visits,
  count(DISTINCT bought.session_id)::DOUBLE / count(DISTINCT ev.session_id) AS conversion_rate
FROM ev LEFT JOIN bought ON bought.session_id = ev.session_id
WHERE brand_name IS NOT NULL
GROUP BY brand_name
