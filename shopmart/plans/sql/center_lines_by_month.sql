-- Order lines per month and distribution-center version valid at each line's time.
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
, lines AS (
    SELECT i.id AS order_item_id, i.product_id, i.created_at, p.distribution_center_id,
           h.name AS center_name, h.latitude AS center_latitude, h.longitude AS center_longitude
    FROM order_items i
    LEFT JOIN products p ON i.product_id = p.id
    LEFT JOIN history h ON h.id = p.distribution_center_id
         AND i.created_at >= h.valid_from AND (h.valid_to IS NULL OR i.created_at < h.valid_to)
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, distribution_center_id, center_name, count(*) AS lines
FROM lines GROUP BY 1, 2, 3
