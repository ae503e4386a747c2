WITH seen AS (
  SELECT *, lag(captured_at) OVER w AS before, lag(cost) OVER w AS old_cost, lag(retail_price) OVER w AS old_retail_price
  FROM product_captures
  WINDOW w AS (PARTITION BY id ORDER BY captured_at)
), versions AS (
  SELECT id, cost, retail_price, captured_at AS valid_from,
    lead(captured_at) OVER (PARTITION BY id ORDER BY captured_at) AS valid_to
  FROM seen
  WHERE before IS NULL OR cost IS DISTINCT FROM old_cost OR retail_price IS DISTINCT FROM old_retail_price
)
SELECT i.id AS order_item_id, i.order_id, i.product_id, i.created_at, i.sale_price AS item_sale_price,
  v.cost AS product_cost, v.retail_price AS product_retail_price,
  i.sale_price - v.cost AS item_profit, v.retail_price - i.sale_price AS item_discount
FROM order_items i
LEFT JOIN versions v
  ON v.id = i.product_id AND v.valid_from <= i.created_at AND (v.valid_to IS NULL OR i.created_at < v.valid_to)
