WITH seen AS (
  SELECT *, lag(captured_at) OVER w AS before, lag(cost) OVER w AS old_cost, lag(retail_price) OVER w AS old_retail_price
  FROM product_captures
  WINDOW w AS (PARTITION BY id ORDER BY captured_at)
), versions AS (
  SELECT * FROM seen
  WHERE before IS NULL OR cost IS DISTINCT FROM old_cost OR retail_price IS DISTINCT FROM old_retail_price
)
SELECT id, cost, retail_price,
  md5(id || '|' || strftime(captured_at, '%Y-%m-%d %H:%M:%S')) AS scd_id,
  captured_at AS updated_at, captured_at AS valid_from,
  lead(captured_at) OVER (PARTITION BY id ORDER BY captured_at) AS valid_to
FROM versions
