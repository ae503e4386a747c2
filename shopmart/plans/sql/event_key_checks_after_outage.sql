-- Event key checks on the table left by the run after the outage.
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
), merged AS (
    SELECT id FROM start_state
    WHERE created_at < TIMESTAMP '2026-03-09 01:00:00' - INTERVAL 7 DAY
       OR id NOT IN (SELECT id FROM batch)
    UNION ALL
    SELECT id FROM batch
), results AS (
    SELECT 'event_id_not_null' AS "check", 'error' AS severity,
           CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures
    FROM merged
    UNION ALL
    SELECT 'event_id_unique', 'error',
           CAST(count(*) AS BIGINT)
    FROM (SELECT id FROM merged WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
)
SELECT "check", severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM results
