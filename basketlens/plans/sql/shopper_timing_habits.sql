-- Earlier orders by weekday and hour.
-- uses: shopper_order_habits
SELECT user_id, COLUMNS('^n_') FROM shopper_order_habits
