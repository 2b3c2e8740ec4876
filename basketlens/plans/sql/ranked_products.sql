-- The sold products of each department, ranked by their lines.
-- uses: lines
SELECT department_id,
       (row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, product_id))::INT AS product_rank,
       product_id, product_name, count(*) AS n_orders
FROM lines JOIN products USING (product_id)
WHERE department_id IS NOT NULL
GROUP BY department_id, product_id, product_name
