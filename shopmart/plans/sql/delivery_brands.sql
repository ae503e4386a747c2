-- Brand named in each delivery's link.
SELECT id AS event_id, ingested_at,
       nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
FROM web_events
