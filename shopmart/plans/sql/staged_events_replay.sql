-- The staged events table after daily incremental runs at 01:00 from 2026-02-02 to
-- 2026-05-01, stated without running them one by one.  The table's latest event
-- after a run is the latest event delivered before it, so each run's lookback
-- cutoff is known up front.  An event is applied by every run that sees one of its
-- deliveries while it is inside that run's lookback (the first run takes
-- everything).  Its first application inserts it; later applications update that
-- row while it is inside the 7-day match window and insert a further copy once it
-- is older.  Each application writes the latest delivery the run can see.
WITH runs AS (
    SELECT r, TIMESTAMP '2026-02-02 01:00:00' + to_days(CAST(r - 1 AS INTEGER)) AS t
    FROM range(1, 90) AS g(r)
), latest AS (
    SELECT r, t, (SELECT max(created_at) FROM web_events w WHERE w.ingested_at < runs.t) AS m
    FROM runs
), cutoffs AS (
    SELECT r, t, lag(m) OVER (ORDER BY r) - INTERVAL 3 DAY AS cutoff FROM latest
), ev AS (
    SELECT id, min(created_at) AS c, min(ingested_at) AS first_in FROM web_events GROUP BY id
), applying AS (
    SELECT e.id, e.c, k.r, k.t,
           min(k.r) OVER (PARTITION BY e.id) AS first_r
    FROM ev e JOIN cutoffs k
      ON e.first_in < k.t AND (k.r = 1 OR e.c > k.cutoff)
), rows_out AS (
    -- the row inserted first, as last written while it could still be matched
    SELECT id, max(r) AS r FROM applying
    WHERE r = first_r OR c >= t - INTERVAL 7 DAY
    GROUP BY id
    UNION ALL
    -- further copies inserted by runs that could no longer match it
    SELECT id, r FROM applying WHERE r > first_r AND c < t - INTERVAL 7 DAY
), versions AS (
    SELECT w.*, o.r FROM rows_out o JOIN runs k ON o.r = k.r
    JOIN web_events w ON w.id = o.id AND w.ingested_at < k.t
    QUALIFY row_number() OVER (PARTITION BY o.id, o.r ORDER BY w.ingested_at DESC) = 1
)
SELECT id AS event_id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri AS web_link, event_type, nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
FROM versions
