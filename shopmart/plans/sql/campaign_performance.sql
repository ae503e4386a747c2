-- Visits, purchasing visits and tagged events per campaign tag.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), visits AS (
    SELECT session_id, bool_or(coalesce(event_type = 'purchase', false)) AS purchased
    FROM ev GROUP BY session_id
), tagged AS (
    SELECT utm_campaign, session_id, count(*) AS n FROM ev
    WHERE utm_campaign IS NOT NULL GROUP BY 1, 2
)
SELECT utm_campaign, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchasing_sessions,
       CAST(sum(n) AS BIGINT) AS events
FROM tagged JOIN visits USING (session_id) GROUP BY 1
