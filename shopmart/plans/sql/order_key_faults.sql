-- Order keys that are NULL (one row for all of them) or repeated.
SELECT order_id AS primary_key, count(*) AS occurrences FROM shop_orders
GROUP BY 1 HAVING order_id IS NULL OR count(*) > 1
