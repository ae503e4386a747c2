-- How often and how deeply each brand sells below retail price.
WITH lines AS (
    SELECT regexp_replace(p.brand, '^\s+|\s+$', '', 'g') AS brand, p.retail_price AS retail, p.retail_price - i.sale_price AS discount
    FROM order_items i JOIN products p ON i.product_id = p.id
)
SELECT brand, count(*) AS lines, count(*) FILTER (WHERE discount > 0) AS discounted_lines,
       sum(discount) AS discount_total,
       CASE WHEN sum(retail) FILTER (WHERE discount IS NOT NULL) <> 0
            THEN sum(discount) / sum(retail) FILTER (WHERE discount IS NOT NULL) END AS discount_rate
FROM lines GROUP BY brand
