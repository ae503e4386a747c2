-- Deliveries newer than the stored maximum minus 3 days (table loaded before 2026-04-01).
WITH start_state AS (
    SELECT * FROM web_events WHERE ingested_at < TIMESTAMP '2026-04-01 00:00:00'
)
SELECT * FROM web_events
WHERE created_at > (SELECT max(created_at) - INTERVAL 3 DAY FROM start_state)
