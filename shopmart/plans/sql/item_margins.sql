-- Line profit and discount.
SELECT i.id AS order_item_id, i.sale_price - p.cost AS item_profit,
       p.retail_price - i.sale_price AS item_discount
FROM order_items i LEFT JOIN products p ON i.product_id = p.id
