-- The distinct product names and aisles of each department.
SELECT department_id, count(DISTINCT product_name) AS n_product_names, count(DISTINCT aisle_id) AS n_aisles
FROM products
WHERE department_id IS NOT NULL
GROUP BY department_id
