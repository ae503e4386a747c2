-- Product page views against lines sold, for every product.
WITH ev AS (
    SELECT id AS event_id, user_id, sequence_number, session_id, created_at,
           ip_address, city, state, postal_code, browser, traffic_source,
           uri AS web_link, event_type, utm_campaign,
           nullif(regexp_extract(uri, '(?s)^.*[^\n]/brand/([^\n]+)', 1), '') AS brand_name
    FROM web_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
), views AS (
    SELECT TRY_CAST(regexp_extract(web_link, '^/product/([0-9]+)$', 1) AS BIGINT) AS product_id,
           count(*) AS views
    FROM ev WHERE event_type = 'product' AND regexp_matches(web_link, '^/product/[0-9]+$')
    GROUP BY 1
), sales AS (
    SELECT product_id, count(*) AS lines_sold, sum(sale_price) AS revenue
    FROM order_items GROUP BY 1
)
SELECT p.id AS product_id, CAST(coalesce(v.views, 0) AS BIGINT) AS views,
       CAST(coalesce(s.lines_sold, 0) AS BIGINT) AS lines_sold,
       coalesce(s.revenue, 0.0) AS revenue,
       CASE WHEN coalesce(s.lines_sold, 0) > 0 THEN coalesce(v.views, 0)::DOUBLE / s.lines_sold END AS views_per_sale
FROM products p LEFT JOIN views v ON p.id = v.product_id LEFT JOIN sales s ON p.id = s.product_id
