-- The first five lines in a fixed order.
-- uses: lines
SELECT (row_number() OVER (ORDER BY order_id, add_to_cart_order, product_id, reordered))::INT AS row_no, *
FROM lines
QUALIFY row_no <= 5
