-- The complete baskets, unscaled, with their order type.
-- uses: complete_baskets, assigned_order_types
SELECT complete_baskets.*, label FROM complete_baskets JOIN assigned_order_types USING (order_id)
