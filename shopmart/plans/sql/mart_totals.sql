-- The mart's total columns, names upper-cased.
WITH lines AS (
    SELECT i.order_id, i.sale_price AS price, p.department AS dept,
           p.cost AS cost, p.retail_price AS retail
    FROM order_items i LEFT JOIN products p ON i.product_id = p.id
), measures AS (
    SELECT order_id,
           sum(price) AS total_sale_price, sum(cost) AS total_product_cost,
           sum(price - cost) AS total_profit, sum(retail - price) AS total_discount,
           sum(CASE WHEN dept = 'Men' THEN price ELSE 0 END) AS total_sold_menswear,
           sum(CASE WHEN dept = 'Women' THEN price ELSE 0 END) AS total_sold_womenswear
    FROM lines GROUP BY order_id
)
SELECT m.total_sale_price AS TOTAL_SALE_PRICE, m.total_product_cost AS TOTAL_PRODUCT_COST,
       m.total_profit AS TOTAL_PROFIT, m.total_discount AS TOTAL_DISCOUNT,
       m.total_sold_menswear AS TOTAL_SOLD_MENSWEAR,
       m.total_sold_womenswear AS TOTAL_SOLD_WOMENSWEAR
FROM shop_orders o LEFT JOIN measures m ON o.order_id = m.order_id
