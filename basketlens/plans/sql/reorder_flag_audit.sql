-- The lines whose reordered flag disagrees with the user's history.
-- uses: lines
SELECT lines.*, user_id,
       (order_number > min(order_number) OVER (PARTITION BY user_id, product_id))::INT AS expected
FROM lines JOIN grocery_orders USING (order_id)
WHERE product_id IS NOT NULL
QUALIFY reordered IS DISTINCT FROM expected
