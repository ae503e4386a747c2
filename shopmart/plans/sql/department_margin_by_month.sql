-- Sales, cost, profit and discount per department and month of the line.
SELECT CAST(date_trunc('month', i.created_at) AS DATE) AS month, p.department AS product_department,
       count(*) AS lines, sum(i.sale_price) AS sales, sum(p.cost) AS cost,
       sum(i.sale_price - p.cost) AS profit, sum(p.retail_price - i.sale_price) AS discount
FROM order_items i LEFT JOIN products p ON i.product_id = p.id
GROUP BY 1, 2
