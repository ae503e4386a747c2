-- Type-2 history of centers over all captures: a version starts wherever a
-- center's tracked values differ from its previous capture.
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
)
SELECT * FROM history
