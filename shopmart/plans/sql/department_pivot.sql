-- Sales per department and order, 0 where an order has lines but none in the department.
WITH lines AS (
    SELECT i.order_id, i.sale_price AS price, p.department AS dept, p.cost AS cost, p.retail_price AS retail
    FROM order_items i LEFT JOIN products p ON i.product_id = p.id
)
SELECT order_id,
       sum(CASE WHEN dept = 'Men' THEN price ELSE 0 END) AS total_sold_menswear,
       sum(CASE WHEN dept = 'Women' THEN price ELSE 0 END) AS total_sold_womenswear
FROM lines GROUP BY order_id
