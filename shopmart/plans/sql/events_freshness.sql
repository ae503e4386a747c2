-- Age of the newest event at each check instant, graded pass, warn or error.
WITH newest AS (SELECT max(created_at) AS max_loaded_at FROM web_events),
t AS (
    SELECT CAST(a AS TIMESTAMP) AS as_of FROM (VALUES ('2026-05-01 06:00:00'), ('2026-05-01 18:00:00'), ('2026-05-02 06:00:00')) v(a)
)
SELECT as_of, max_loaded_at,
       CAST(trunc((epoch_us(as_of) - epoch_us(max_loaded_at)) / 1e6) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL OR (epoch_us(as_of) - epoch_us(max_loaded_at)) / 1e6 >= 86401 THEN 'error'
            WHEN (epoch_us(as_of) - epoch_us(max_loaded_at)) / 1e6 >= 43201 THEN 'warn' ELSE 'pass' END AS status
FROM t, newest
