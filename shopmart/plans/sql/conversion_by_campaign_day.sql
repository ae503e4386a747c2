-- Visits, purchasing visits and conversion per campaign tag and visit day.
WITH ev AS (
    SELECT * FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), visits AS (
    SELECT session_id, min(created_at) AS started_at,
           bool_or(coalesce(event_type = 'purchase', false)) AS purchased
    FROM ev GROUP BY session_id
), tagged AS (
    SELECT DISTINCT utm_campaign, session_id FROM ev WHERE utm_campaign IS NOT NULL
)
SELECT utm_campaign, CAST(started_at AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE purchased) AS purchasing_sessions,
       (count(*) FILTER (WHERE purchased))::DOUBLE / count(*) AS conversion_rate
FROM tagged JOIN visits USING (session_id) GROUP BY 1, 2
