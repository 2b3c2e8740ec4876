-- Every department, whether it sells food, and its lines.
-- uses: lines
SELECT department_id, department,
       coalesce(department IN ('frozen', 'bakery', 'produce', 'alcohol', 'international', 'beverages',
                               'dry goods pasta', 'bulk', 'meat seafood', 'pantry', 'breakfast',
                               'canned goods', 'dairy eggs', 'snacks', 'deli'), false)::INT AS grocery,
       count(order_id) AS n_lines
FROM departments LEFT JOIN products USING (department_id) LEFT JOIN lines USING (product_id)
GROUP BY department_id, department
