-- The five most ordered products of each department, with its name.
-- uses: ranked_products
SELECT department_id, product_rank, department, product_id, product_name, n_orders
FROM ranked_products LEFT JOIN departments USING (department_id)
WHERE product_rank <= 5
