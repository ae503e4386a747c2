-- Ship and transit hours per month: counts, means and exact medians.
WITH orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
), t AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
           CASE WHEN shipped_at IS NOT NULL AND shipped_at >= created_at
                THEN (epoch_us(shipped_at) - epoch_us(created_at)) / 3.6e9 END AS ship,
           CASE WHEN delivered_at IS NOT NULL AND shipped_at IS NOT NULL AND delivered_at >= shipped_at
                THEN (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 END AS transit
    FROM orders
)
SELECT month, count(ship) AS shipped_orders, avg(ship) AS mean_ship_hours,
       median(ship) AS median_ship_hours, count(transit) AS delivered_orders,
       avg(transit) AS mean_transit_hours, median(transit) AS median_transit_hours
FROM t GROUP BY 1
