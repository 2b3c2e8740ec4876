-- The best sellers as a grid of departments by rank.
-- uses: top_products_per_department
SELECT department_id, department,
       max(product_name) FILTER (product_rank = 1) AS rank_1,
       max(product_name) FILTER (product_rank = 2) AS rank_2,
       max(product_name) FILTER (product_rank = 3) AS rank_3,
       max(product_name) FILTER (product_rank = 4) AS rank_4,
       max(product_name) FILTER (product_rank = 5) AS rank_5
FROM top_products_per_department
GROUP BY department_id, department
