-- The incremental run after an eight-day outage: rows stored before the match window are inserted again.
WITH start_state AS (
    SELECT * FROM web_events
    WHERE ingested_at < TIMESTAMP '2026-03-01 01:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), cutoff AS (
    SELECT max(created_at) - INTERVAL 3 DAY AS t FROM start_state
), batch AS (
    SELECT * FROM web_events
    WHERE ingested_at < TIMESTAMP '2026-03-09 01:00:00'
      AND created_at > (SELECT t FROM cutoff)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), kept AS (
    SELECT *, NULL AS _extra FROM start_state
    WHERE created_at < TIMESTAMP '2026-03-09 01:00:00' - INTERVAL 7 DAY
       OR id NOT IN (SELECT id FROM batch)
), merged AS (
    SELECT * FROM kept
    UNION ALL BY NAME
    SELECT *, NULL AS _extra FROM batch
)
SELECT id AS event_id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri AS web_link, event_type, nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
FROM merged
