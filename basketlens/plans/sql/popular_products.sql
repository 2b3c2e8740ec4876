-- The seven most ordered products of each department.
-- uses: ranked_products
SELECT * FROM ranked_products WHERE product_rank <= 7
