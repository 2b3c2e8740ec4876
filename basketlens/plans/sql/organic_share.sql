-- How much of the catalogue is organic.
SELECT count(*) AS n_products,
       count(*) FILTER (contains(lower(product_name), 'organic')) AS n_organic,
       n_organic / nullif(n_products, 0) AS organic_share
FROM products
