-- Staged orders with their line measures; orders without lines keep NULLs.
WITH lines AS (
    SELECT i.order_id, i.sale_price AS price, p.department AS dept, p.cost AS cost, p.retail_price AS retail
    FROM order_items i LEFT JOIN products p ON i.product_id = p.id
), m AS (
    SELECT order_id, sum(price) AS total_sale_price, sum(cost) AS total_product_cost,
           sum(price - cost) AS total_profit, sum(retail - price) AS total_discount,
           sum(CASE WHEN dept = 'Men' THEN price ELSE 0 END) AS total_sold_menswear,
           sum(CASE WHEN dept = 'Women' THEN price ELSE 0 END) AS total_sold_womenswear
    FROM lines GROUP BY order_id
)
SELECT o.order_id, o.user_id, o.created_at, o.returned_at, o.delivered_at, o.shipped_at, o.status,
       o.num_of_item AS num_items_ordered, m.total_sale_price, m.total_product_cost, m.total_profit,
       m.total_discount, m.total_sold_menswear, m.total_sold_womenswear
FROM shop_orders o LEFT JOIN m ON o.order_id = m.order_id
