-- Ten best-selling products by revenue within each department.
WITH per_product AS (
    SELECT p.department, p.id AS product_id, p.brand, p.name,
           coalesce(sum(i.sale_price), 0.0) AS revenue, count(*) AS lines
    FROM order_items i JOIN products p ON i.product_id = p.id
    WHERE p.department IS NOT NULL
    GROUP BY 1, 2, 3, 4
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY department ORDER BY revenue DESC, product_id) AS rank
    FROM per_product
)
SELECT department, rank, product_id, brand, name, revenue, lines FROM ranked WHERE rank <= 10
