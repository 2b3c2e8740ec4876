-- Every product with its line count and its popular and organic flags.
-- uses: lines, popular_products
SELECT products.*, n_orders,
       coalesce(product_name IN (SELECT product_name FROM popular_products), false)::INT AS popular,
       coalesce(contains(lower(product_name), 'organic'), false)::INT AS organic
FROM products
LEFT JOIN (SELECT product_id, count(*) AS n_orders FROM lines GROUP BY product_id) USING (product_id)
