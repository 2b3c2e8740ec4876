-- Every order with its size and size class.
-- uses: order_sizes
SELECT * REPLACE (CASE WHEN isfinite(days_since_prior_order) THEN days_since_prior_order END
                  AS days_since_prior_order),
       CASE WHEN order_size <= 5 THEN 'small'
            WHEN order_size <= 10 THEN 'medium'
            WHEN order_size <= 20 THEN 'large'
            WHEN order_size <= 10000 THEN 'xl' END AS size_cat
FROM grocery_orders LEFT JOIN order_sizes USING (order_id)
