-- Staged events rebuilt from every delivery: latest delivery per event id.
SELECT id AS event_id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri AS web_link, event_type, nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
FROM web_events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
