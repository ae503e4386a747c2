-- Events, visits, signed-in visitors and purchases per state and month.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, state, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM ev GROUP BY 1, 2
