-- Visits reaching each funnel stage per day, stages counted independently.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), visits AS (
    SELECT session_id, min(created_at) AS started_at,
           bool_or(event_type IN ('department', 'product')) AS browsed,
           bool_or(event_type = 'product') AS viewed_product,
           bool_or(event_type = 'cart') AS carted,
           bool_or(event_type = 'purchase') AS purchased
    FROM ev GROUP BY session_id
)
SELECT CAST(started_at AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE browsed) AS browsed,
       count(*) FILTER (WHERE viewed_product) AS viewed_product,
       count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE purchased) AS purchased
FROM visits GROUP BY 1
