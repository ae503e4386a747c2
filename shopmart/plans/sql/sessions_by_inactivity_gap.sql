-- Visits of signed-in users split at gaps of more than thirty minutes.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), marked AS (
    SELECT user_id, created_at, event_id,
           CASE WHEN lag(created_at) OVER w IS NULL
                  OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM ev WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_number
    FROM marked
)
SELECT user_id, CAST(visit_number AS BIGINT) AS visit_number, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS events
FROM numbered GROUP BY 1, 2
