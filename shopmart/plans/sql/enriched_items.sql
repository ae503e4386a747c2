-- Order lines with product department, cost, retail price, profit and discount.
SELECT i.id AS order_item_id, i.order_id, i.user_id, i.product_id,
       i.sale_price AS item_sale_price,
       p.department AS product_department, p.cost AS product_cost,
       p.retail_price AS product_retail_price,
       i.sale_price - p.cost AS item_profit,
       p.retail_price - i.sale_price AS item_discount
FROM order_items i LEFT JOIN products p ON i.product_id = p.id
