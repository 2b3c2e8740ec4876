-- The rows of the raw tables and the distinct shoppers.
-- uses: lines
SELECT 'products' AS measure, count(*) AS n FROM products
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'orders', count(*) FROM grocery_orders
UNION ALL SELECT 'order_products', count(*) FROM lines
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM grocery_orders
