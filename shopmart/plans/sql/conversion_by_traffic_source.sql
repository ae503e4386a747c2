-- Visits per landing traffic source (source of the first event) and conversion.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), visits AS (
    SELECT session_id,
           arg_min(traffic_source, (sequence_number, event_id)) AS traffic_source,
           bool_or(coalesce(event_type = 'purchase', false)) AS purchased
    FROM ev GROUP BY session_id
)
SELECT traffic_source, count(*) AS sessions,
       count(*) FILTER (WHERE purchased) AS purchasing_sessions,
       (count(*) FILTER (WHERE purchased))::DOUBLE / count(*) AS conversion_rate
FROM visits GROUP BY 1
