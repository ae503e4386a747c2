-- Statuses outside the exported list, with counts.
SELECT status AS value, count(*) AS occurrences FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned')
GROUP BY 1
