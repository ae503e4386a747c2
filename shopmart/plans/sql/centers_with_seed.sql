-- Centers of the latest capture, then the seeded new centers.
SELECT id, name, latitude, longitude, 'capture' AS origin
FROM center_captures
WHERE captured_at = (SELECT max(captured_at) FROM center_captures)
UNION ALL
SELECT id, name, latitude, longitude, 'seed' AS origin FROM new_centers
