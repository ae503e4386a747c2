-- Number of lines per order.
SELECT order_id, count(*) AS num_of_items_in_order FROM order_items GROUP BY order_id
