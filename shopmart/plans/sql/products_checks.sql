-- Declared product checks, run on both staged versions (same source columns).
WITH c AS (
    SELECT 'product_id_not_null' AS "check", 'error' AS severity, count(*) FILTER (WHERE id IS NULL) AS failures FROM products
    UNION ALL SELECT 'product_id_unique', 'error',
           (SELECT count(*) FROM (SELECT id FROM products WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'cost_not_null', 'warn', count(*) FILTER (WHERE cost IS NULL) FROM products
    UNION ALL SELECT 'retail_price_not_null', 'warn', count(*) FILTER (WHERE retail_price IS NULL) FROM products
    UNION ALL SELECT 'department_not_null', 'warn', count(*) FILTER (WHERE department IS NULL) FROM products
    UNION ALL SELECT 'cost_min_0', 'warn', count(*) FILTER (WHERE cost < 0) FROM products
    UNION ALL SELECT 'retail_price_min_0', 'warn', count(*) FILTER (WHERE retail_price < 0) FROM products
    UNION ALL SELECT 'retail_price_ge_cost', 'warn', count(*) FILTER (WHERE retail_price < cost) FROM products
    UNION ALL SELECT 'department_accepted', 'error',
           count(DISTINCT department) FILTER (WHERE department NOT IN ('Men', 'Women')) FROM products
)
SELECT v.version, "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM c CROSS JOIN (VALUES (1), (2)) v(version)
