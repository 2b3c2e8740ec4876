-- The number of lines of every order id that has any.
-- uses: lines
SELECT order_id, count(*) AS order_size FROM lines GROUP BY order_id
