-- Every line with the facts of its order, product and aisle.
-- uses: lines, orders_with_size, product_features, aisle_category_flags
SELECT *
FROM lines
LEFT JOIN orders_with_size USING (order_id)
LEFT JOIN product_features USING (product_id)
LEFT JOIN aisle_category_flags USING (aisle_id)
