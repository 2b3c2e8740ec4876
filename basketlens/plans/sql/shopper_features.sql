-- The 51 features of every user with a history.
-- uses: shopper_basket_habits, shopper_affinities
SELECT * EXCLUDE (n_lines) FROM shopper_basket_habits JOIN shopper_affinities USING (user_id)
