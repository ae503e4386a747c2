-- Share of sold lines that were returned, per brand.
WITH orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
)
SELECT regexp_replace(p.brand, '^\s+|\s+$', '', 'g') AS brand, count(*) AS lines,
       count(*) FILTER (WHERE lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) = 'returned') AS returned_lines,
       (count(*) FILTER (WHERE lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) = 'returned'))::DOUBLE / count(*) AS return_rate
FROM order_items i JOIN products p ON i.product_id = p.id JOIN orders o ON i.order_id = o.order_id
GROUP BY 1
