-- Per snapshot run: centers new, changed, unchanged and missing.
WITH captures AS (
    SELECT DISTINCT ON (id, captured_at) id, name, latitude, longitude, captured_at
    FROM center_captures ORDER BY id, captured_at
), marked AS (
    SELECT *,
           lag(captured_at) OVER w IS NULL
           OR name IS DISTINCT FROM lag(name) OVER w
           OR latitude IS DISTINCT FROM lag(latitude) OVER w
           OR longitude IS DISTINCT FROM lag(longitude) OVER w AS starts
    FROM captures WINDOW w AS (PARTITION BY id ORDER BY captured_at)
), history AS (
    SELECT id, name, latitude, longitude,
           md5(CAST(id AS VARCHAR) || '|' || CAST(captured_at AS VARCHAR)) AS scd_id,
           captured_at AS updated_at, captured_at AS valid_from,
           lead(captured_at) OVER (PARTITION BY id ORDER BY captured_at) AS valid_to
    FROM marked WHERE starts
), firsts AS (
    SELECT id, min(valid_from) AS first_at FROM history GROUP BY id
), runs AS (
    SELECT captured_at AS run_at, count(*) AS present FROM captures GROUP BY 1
), starts AS (
    SELECT h.valid_from AS run_at,
           count(*) FILTER (WHERE h.valid_from = f.first_at) AS new_ids,
           count(*) FILTER (WHERE h.valid_from <> f.first_at) AS changed_ids
    FROM history h JOIN firsts f USING (id) GROUP BY 1
)
SELECT r.run_at, CAST(coalesce(s.new_ids, 0) AS BIGINT) AS new_ids,
       CAST(coalesce(s.changed_ids, 0) AS BIGINT) AS changed_ids,
       CAST(r.present - coalesce(s.new_ids, 0) - coalesce(s.changed_ids, 0) AS BIGINT) AS unchanged_ids,
       CAST((SELECT count(*) FROM firsts f WHERE f.first_at < r.run_at)
            - (r.present - coalesce(s.new_ids, 0)) AS BIGINT) AS missing_ids
FROM runs r LEFT JOIN starts s USING (run_at)
