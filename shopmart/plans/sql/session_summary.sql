-- One row per visit.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
)
SELECT session_id, min(user_id) AS user_id, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'product') AS product_views,
       bool_or(coalesce(event_type = 'purchase', false)) AS purchased,
       arg_min(web_link, (sequence_number, event_id)) AS landing_link
FROM ev GROUP BY session_id
