-- Events per hour and type: deliveries at most a day late, each id counted once, by its first delivery.
WITH counted AS (
    SELECT id, created_at, arg_min(event_type, ingested_at) AS event_type FROM web_events
    WHERE ingested_at <= created_at + INTERVAL 24 HOUR
    GROUP BY id, created_at
)
SELECT date_trunc('hour', created_at) AS window_start, event_type, count(*) AS events
FROM counted GROUP BY 1, 2
