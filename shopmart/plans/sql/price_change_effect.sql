-- Every price period is compared with all lines of its product.
WITH prices AS (
  SELECT id, retail_price, captured_at,
    lag(captured_at) OVER w AS before, lag(retail_price) OVER w AS old_price
  FROM product_captures WINDOW w AS (PARTITION BY id ORDER BY captured_at)
), periods AS (
  SELECT id AS product_id, retail_price, captured_at AS starts_at,
    lead(captured_at) OVER (PARTITION BY id ORDER BY captured_at) AS ends_at
  FROM prices WHERE before IS NULL OR retail_price IS DISTINCT FROM old_price
), bounded AS (
  SELECT *, coalesce(ends_at, (SELECT max(created_at) FROM order_items)) AS until FROM periods
), rated AS (
  SELECT b.product_id, b.retail_price, b.starts_at,
    CASE WHEN b.until > b.starts_at
      THEN count(i.id) / (epoch_us(b.until) - epoch_us(b.starts_at))::DOUBLE * 86400000000 END AS rate
  FROM bounded b LEFT JOIN order_items i
    ON i.product_id = b.product_id AND i.created_at >= b.starts_at AND (b.ends_at IS NULL OR i.created_at < b.ends_at)
  GROUP BY b.product_id, b.retail_price, b.starts_at, b.until
)
SELECT product_id, starts_at AS changed_at, lag(retail_price) OVER w AS old_price, retail_price AS new_price,
  lag(rate) OVER w AS old_lines_per_day, rate AS new_lines_per_day
FROM rated
WINDOW w AS (PARTITION BY product_id ORDER BY starts_at)
QUALIFY lag(starts_at) OVER w IS NOT NULL
