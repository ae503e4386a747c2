-- Unbounded upsert of the latest deliveries of two weeks into the stored table.
WITH target AS (
    SELECT * FROM web_events
    WHERE ingested_at < TIMESTAMP '2026-04-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), batch AS (
    SELECT * FROM web_events
    WHERE ingested_at >= TIMESTAMP '2026-04-01 00:00:00'
      AND ingested_at < TIMESTAMP '2026-04-15 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), merged AS (
    SELECT * FROM target WHERE id NOT IN (SELECT id FROM batch)
    UNION ALL
    SELECT * FROM batch
)
SELECT id AS event_id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri AS web_link, event_type, nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
FROM merged
