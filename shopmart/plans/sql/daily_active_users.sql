-- Events, visits, signed-in users and guest events per day.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
)
SELECT CAST(created_at AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE user_id IS NULL) AS guest_events
FROM ev GROUP BY 1
