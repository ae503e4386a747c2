-- One row per order row with lifecycle, weekend flag, line totals,
-- department sales and whole days since the buyer's first order.
WITH lines AS (
    SELECT i.order_id, i.sale_price AS price, p.department AS dept,
           p.cost AS cost, p.retail_price AS retail
    FROM order_items i LEFT JOIN products p ON i.product_id = p.id
), measures AS (
    SELECT order_id,
           sum(price) AS total_sale_price,
           sum(cost) AS total_product_cost,
           sum(price - cost) AS total_profit,
           sum(retail - price) AS total_discount,
           sum(CASE WHEN dept = 'Men' THEN price ELSE 0 END) AS total_sold_menswear,
           sum(CASE WHEN dept = 'Women' THEN price ELSE 0 END) AS total_sold_womenswear
    FROM lines GROUP BY order_id
), firsts AS (
    SELECT user_id, min(created_at) AS first_at FROM shop_orders GROUP BY user_id
)
SELECT o.order_id,
       o.created_at AS order_created_at,
       isodow(o.created_at) >= 6 AS order_was_created_on_weekend,
       o.shipped_at AS order_shipped_at,
       o.delivered_at AS order_delivered_at,
       o.returned_at AS order_returned_at,
       o.status AS order_status,
       o.num_of_item AS num_items_ordered,
       m.total_sale_price, m.total_product_cost, m.total_profit, m.total_discount,
       m.total_sold_menswear, m.total_sold_womenswear,
       CAST(date_sub('day', f.first_at, o.created_at) AS BIGINT) AS days_since_first_order
FROM shop_orders o
LEFT JOIN measures m ON o.order_id = m.order_id
LEFT JOIN firsts f ON o.user_id = f.user_id
