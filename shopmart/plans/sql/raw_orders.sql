-- The raw orders source as stored.
SELECT * FROM shop_orders
