-- The type of each user's earliest complete train order.
-- uses: typed_baskets
SELECT user_id, label
FROM typed_baskets
WHERE eval_set = 'train'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) = 1
