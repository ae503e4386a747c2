-- Twenty most viewed department-page brands per month.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), views AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, brand_name, count(*) AS views
    FROM ev WHERE event_type = 'department' AND brand_name IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY views DESC, brand_name ASC) AS rank,
           brand_name, views
    FROM views
)
SELECT month, rank, brand_name, views FROM ranked WHERE rank <= 20
