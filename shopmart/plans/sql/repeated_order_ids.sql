-- Order ids that occur more than once, with their counts.
SELECT order_id AS value, count(*) AS occurrences FROM shop_orders
WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
