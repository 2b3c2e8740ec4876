-- The 51 features with the type of the user's next order.
-- uses: shopper_features, next_order_label
SELECT * EXCLUDE (n_orders) FROM shopper_features JOIN next_order_label USING (user_id)
