-- The departments among each aisle's sold products.
-- uses: lines
SELECT aisle_id,
       count(DISTINCT department_id) FILTER (order_id IS NOT NULL) AS n_departments,
       n_departments = 1 AS one_department
FROM products LEFT JOIN lines USING (product_id)
WHERE aisle_id IS NOT NULL
GROUP BY aisle_id
