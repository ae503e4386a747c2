-- Moves from one event type to the next within visits, with counts.
WITH ev AS (
    SELECT * FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), moves AS (
    SELECT lag(event_type) OVER (PARTITION BY session_id ORDER BY sequence_number, id) AS from_type,
           event_type AS to_type,
           lag(id) OVER (PARTITION BY session_id ORDER BY sequence_number, id) AS prev_id
    FROM ev
)
SELECT from_type, to_type, count(*) AS transitions FROM moves WHERE prev_id IS NOT NULL GROUP BY 1, 2
