-- Null and unmatched ids in each relation between the raw tables.
-- uses: lines
WITH checked (relation, id, found) AS (
    SELECT 'lines_to_orders', order_id, order_id IN (SELECT order_id FROM grocery_orders) FROM lines
    UNION ALL
    SELECT 'lines_to_products', product_id, product_id IN (SELECT product_id FROM products) FROM lines
    UNION ALL
    SELECT 'products_to_aisles', aisle_id, aisle_id IN (SELECT aisle_id FROM aisles) FROM products
    UNION ALL
    SELECT 'products_to_departments', department_id, department_id IN (SELECT department_id FROM departments)
    FROM products
    UNION ALL
    SELECT 'orders_to_lines', order_id, order_id IN (SELECT order_id FROM lines)
    FROM grocery_orders WHERE eval_set <> 'test'
)
SELECT relation, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(id) FILTER (NOT found) AS n_unmatched, count(DISTINCT id) FILTER (NOT found) AS n_unmatched_ids
FROM checked
GROUP BY relation
