-- Event ids delivered more than once, with deliveries and distinct versions.
WITH versions AS (
    SELECT id, count(*) AS n FROM (
        SELECT DISTINCT id, user_id, sequence_number, session_id, created_at, ip_address, city,
               state, postal_code, browser, traffic_source, uri, event_type, utm_campaign
        FROM web_events) GROUP BY id
)
SELECT w.id AS event_id, count(*) AS deliveries, any_value(v.n) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM web_events w JOIN versions v ON w.id = v.id
GROUP BY w.id HAVING count(*) >= 2
