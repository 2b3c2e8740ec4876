-- The distinct values of the catalogue's descriptive columns.
SELECT 'product_name' AS column_name, count(DISTINCT product_name) AS n_distinct FROM products
UNION ALL SELECT 'aisle_id', count(DISTINCT aisle_id) FROM products
UNION ALL SELECT 'department_id', count(DISTINCT department_id) FROM products
