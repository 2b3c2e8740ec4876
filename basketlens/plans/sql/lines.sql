-- Both line tables, stacked.
SELECT * FROM order_products_prior
UNION ALL BY NAME
SELECT * FROM order_products_train
