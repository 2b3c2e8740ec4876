-- The standardized baskets, one row per feature.
-- uses: scaled_baskets
SELECT * FROM scaled_baskets UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (order_id))))
