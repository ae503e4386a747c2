-- Declared checks of the order mart.
WITH mart AS (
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
), c AS (
    SELECT 'order_id_primary_key' AS "check", 'error' AS severity,
           (SELECT count(*) FROM (SELECT order_id FROM mart GROUP BY 1 HAVING order_id IS NULL OR count(*) > 1)) AS failures
    UNION ALL SELECT 'order_id_in_orders', 'error',
           count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM mart
    UNION ALL SELECT 'order_was_created_on_weekend_not_null', 'warn', count(*) FILTER (WHERE order_was_created_on_weekend IS NULL) FROM mart
    UNION ALL SELECT 'total_sale_price_not_null', 'warn', count(*) FILTER (WHERE total_sale_price IS NULL) FROM mart
    UNION ALL SELECT 'total_sale_price_min_0', 'warn', count(*) FILTER (WHERE total_sale_price < 0) FROM mart
    UNION ALL SELECT 'total_product_cost_not_null', 'warn', count(*) FILTER (WHERE total_product_cost IS NULL) FROM mart
    UNION ALL SELECT 'total_product_cost_min_0', 'warn', count(*) FILTER (WHERE total_product_cost < 0) FROM mart
    UNION ALL SELECT 'total_profit_not_null', 'warn', count(*) FILTER (WHERE total_profit IS NULL) FROM mart
    UNION ALL SELECT 'total_profit_min_0', 'warn', count(*) FILTER (WHERE total_profit < 0) FROM mart
    UNION ALL SELECT 'total_discount_not_null', 'warn', count(*) FILTER (WHERE total_discount IS NULL) FROM mart
    UNION ALL SELECT 'total_discount_min_0', 'warn', count(*) FILTER (WHERE total_discount < 0) FROM mart
    UNION ALL SELECT 'total_sold_menswear_not_null', 'warn', count(*) FILTER (WHERE total_sold_menswear IS NULL) FROM mart
    UNION ALL SELECT 'total_sold_menswear_min_0', 'warn', count(*) FILTER (WHERE total_sold_menswear < 0) FROM mart
    UNION ALL SELECT 'total_sold_womenswear_not_null', 'warn', count(*) FILTER (WHERE total_sold_womenswear IS NULL) FROM mart
    UNION ALL SELECT 'total_sold_womenswear_min_0', 'warn', count(*) FILTER (WHERE total_sold_womenswear < 0) FROM mart
    UNION ALL SELECT 'days_since_first_order_not_null', 'warn', count(*) FILTER (WHERE days_since_first_order IS NULL) FROM mart
    UNION ALL SELECT 'days_since_first_order_min_0', 'warn', count(*) FILTER (WHERE days_since_first_order < 0) FROM mart
)
SELECT "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM c
